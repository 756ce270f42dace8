WITH RECURSIVE due AS (
    SELECT competition, match_timestamp::DATE AS kickoff_day
    FROM $current_matches
    WHERE match_timestamp + INTERVAL 24 HOUR < (SELECT max(ingested_at::TIMESTAMP) FROM raw_matches)
        AND (
            status IN ('SCHEDULED', 'TIMED', 'POSTPONED', 'IN_PLAY', 'PAUSED', 'SUSPENDED')
            OR status = 'FINISHED' AND (home_score + away_score IS NULL OR home_result = 'UNKNOWN')
        )
), starts (competition, date_from) AS (
    SELECT competition, min(kickoff_day) FROM due GROUP BY competition
    UNION ALL
    SELECT competition, min(kickoff_day)
    FROM starts JOIN due USING (competition)
    WHERE kickoff_day > date_from + 6
    GROUP BY competition
), requests AS (
    SELECT competition, date_from, max(kickoff_day) AS date_to, count(*) AS matches
    FROM starts JOIN due USING (competition)
    WHERE kickoff_day BETWEEN date_from AND date_from + 6
    GROUP BY competition, date_from
)
SELECT *, row_number() OVER (ORDER BY matches DESC, competition, date_from) AS request_no,
    (request_no - 1) // 10 AS send_minute
FROM requests
