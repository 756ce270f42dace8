FROM $loaded_rows WHERE match_id IS NOT NULL
