WITH rested AS (
    SELECT team_id, match_id, opponent_id,
        date_sub('second', lag(match_timestamp) OVER in_order, match_timestamp) AS rest_seconds,
        count(*) OVER (
            PARTITION BY team_id ORDER BY match_timestamp
            RANGE BETWEEN INTERVAL 336 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        ) AS matches_last_14_days
    FROM $current_sides
    WHERE status IN ('FINISHED', 'IN_PLAY', 'PAUSED', 'TIMED', 'SCHEDULED')
        AND match_timestamp IS NOT NULL AND team_id <> opponent_id
    WINDOW in_order AS (PARTITION BY team_id ORDER BY match_timestamp, match_id)
)
SELECT own.* EXCLUDE (opponent_id), own.rest_seconds - rival.rest_seconds AS rest_advantage_seconds
FROM rested AS own
JOIN rested AS rival ON rival.match_id = own.match_id AND rival.team_id = own.opponent_id
