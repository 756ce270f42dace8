SELECT competition, execution_date, execution_date[1:4] AS year, execution_date[6:7] AS month,
    execution_date[9:10] AS day, ingested_at::TIMESTAMP AS ingested_at, count(*) AS documents,
    sum(match_count)::BIGINT AS match_count
FROM $wrap_envelope
GROUP BY ALL
