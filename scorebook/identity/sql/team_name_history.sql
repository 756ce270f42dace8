WITH matches AS (FROM raw_matches), carried AS (
    SELECT team_id, team_name, min(ingested_at::TIMESTAMP) AS first_seen,
        max(ingested_at::TIMESTAMP) AS last_seen, count(DISTINCT match_id) AS matches
    FROM $sides
    WHERE team_name IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY team_id) AS names,
    row_number() OVER (PARTITION BY team_id ORDER BY last_seen DESC, matches DESC, team_name) = 1
        AS is_current
FROM carried
