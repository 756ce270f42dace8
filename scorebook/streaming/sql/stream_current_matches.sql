SELECT * EXCLUDE (competition) FROM $current_entries
