SELECT count(*) AS row_count, count(*) - count(match_id) AS null_key_rows FROM raw_matches
