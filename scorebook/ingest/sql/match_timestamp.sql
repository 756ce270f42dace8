SELECT envelope_id, entry_index, match_date, match_timestamp FROM $delivered_entries
