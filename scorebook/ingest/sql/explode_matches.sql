SELECT envelope_id, entry_index, ingested_at, execution_date, match_id FROM $delivered_entries
