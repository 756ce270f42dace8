SELECT column_name, key_value, count(*) AS rows_estimate,
    (SELECT count(*) FROM raw_matches) AS total_rows
FROM raw_matches UNPIVOT (key_value FOR column_name IN (competition, execution_date, ingested_at))
GROUP BY column_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_matches)
