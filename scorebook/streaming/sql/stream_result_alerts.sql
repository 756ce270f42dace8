SELECT match_id, home_score, away_score, min(ingested_at::TIMESTAMP) AS first_seen_at,
    (row_number() OVER (PARTITION BY match_id ORDER BY first_seen_at, home_score, away_score))::INT
        AS result_no
FROM $delivered_entries
WHERE match_id IS NOT NULL AND status = 'FINISHED' AND total_goals IS NOT NULL
GROUP BY match_id, home_score, away_score
