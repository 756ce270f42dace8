SELECT competition, execution_date, count(DISTINCT ingested_at::TIMESTAMP) AS runs,
    count(*) AS rows_before, count(*) - count(match_id) AS null_id_rows,
    count(match_id) - count(DISTINCT whole_row) FILTER (match_id IS NOT NULL) AS exact_repeats,
    count(match_id) - exact_repeats - count(DISTINCT match_id) AS superseded,
    count(DISTINCT match_id) AS rows_after
FROM raw_matches AS whole_row
GROUP BY competition, execution_date
