WITH versions AS (
    SELECT match_id, seen_at, status, match_timestamp, home_team_id, away_team_id, home_score,
        away_score, winner,
        version - row_number() OVER (
            PARTITION BY match_id, status, match_timestamp, home_team_id, away_team_id, home_score,
                away_score, winner
            ORDER BY version
        ) AS period
    FROM $match_versions
), periods AS (
    SELECT * EXCLUDE (seen_at), min(seen_at) AS valid_from, count(*) AS sightings
    FROM versions
    GROUP BY ALL
)
SELECT * EXCLUDE (period), (row_number() OVER in_order)::INT AS period_no,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM periods
WINDOW in_order AS (PARTITION BY match_id ORDER BY valid_from)
