WITH files AS (
    SELECT response_id AS file_path,
        json_object(
            'ingested_at', ingested_at, 'execution_date', execution_date,
            'competition', competition, 'data', try(body::JSON)
        ) AS content
    FROM $landed_responses
), envelopes AS MATERIALIZED (
    SELECT * EXCLUDE (content) FROM $checked_files WHERE reason IS NULL
), fresh AS (
    WITH loaded AS (SELECT *, NULL AS season FROM $cleaned_entries)
    SELECT DISTINCT ON (match_id) * FROM $numbered_rows ORDER BY age
), stored AS $current_matches, requests AS (
    FROM api_responses WHERE response_id IN (SELECT file_path FROM envelopes)
), actions AS (
    SELECT match_id, stored.status AS old_status,
        CASE
            WHEN stored.match_id IS NULL THEN 'ADDED'
            WHEN fresh.match_id IS NOT NULL THEN 'REPLACED'
            WHEN EXISTS (
                FROM requests
                WHERE requests.competition = stored.competition AND stored.match_timestamp::DATE
                    BETWEEN coalesce(date_from, '0001-01-01')::DATE
                    AND coalesce(date_to, '9999-12-31')::DATE
            ) THEN 'REMOVED'
            ELSE 'KEPT'
        END AS action
    FROM stored FULL JOIN fresh USING (match_id)
    WHERE stored.match_timestamp::DATE BETWEEN '2026-03-08' AND '2026-03-21'
        OR fresh.match_timestamp::DATE BETWEEN '2026-03-08' AND '2026-03-21'
), afterwards AS (
    FROM fresh
    UNION ALL BY NAME
    FROM stored WHERE match_id IN (SELECT match_id FROM actions WHERE action = 'KEPT')
)
SELECT match_id, action, old_status, status, match_timestamp, home_team_id, away_team_id,
    home_score, away_score, home_result, ingested_at::TIMESTAMP AS ingested_at
FROM actions LEFT JOIN afterwards USING (match_id)
