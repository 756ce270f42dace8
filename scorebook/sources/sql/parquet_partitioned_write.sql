SELECT * EXCLUDE (envelope_id, entry_index, competition) FROM $accepted_entries
