WITH snapshots AS (SELECT DISTINCT competition, season, seen_at FROM $match_rows)
SELECT match_id, competition, season, status, ingested_at::TIMESTAMP AS last_seen_at,
    count(*) AS missed_snapshots, status IS NOT DISTINCT FROM 'FINISHED' AS still_counted
FROM $current_matches AS matches JOIN snapshots USING (competition, season)
WHERE seen_at > ingested_at::TIMESTAMP
GROUP BY ALL
