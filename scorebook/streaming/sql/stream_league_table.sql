WITH matches AS $current_matches
FROM $short_tables
