SELECT count(*) - count(match_id) AS null_key_rows, null_key_rows = 0 AS has_all_keys
FROM $delivered_entries
