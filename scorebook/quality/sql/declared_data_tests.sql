WITH failing (table_name, column_names, check_name, occurrences) AS (
    SELECT 'raw_matches', 'match_id,ingested_at', 'unique', count(*) FROM raw_matches
    WHERE match_id IS NOT NULL GROUP BY match_id, ingested_at HAVING count(*) > 1
    UNION ALL
    SELECT 'standings_docs', 'competition,ingested_at', 'unique', count(*) FROM standings_docs
    GROUP BY competition, ingested_at HAVING count(*) > 1
    UNION ALL
    SELECT 'api_responses', 'response_id', 'unique', count(*) FROM api_responses
    GROUP BY response_id HAVING count(*) > 1
    UNION ALL
    SELECT 'raw_matches', 'match_timestamp', 'not_null', 1 FROM raw_matches
    WHERE match_timestamp IS NULL
    UNION ALL
    SELECT 'match_envelopes', 'data.matches', 'not_null', 1 FROM match_envelopes
    WHERE data.matches IS NULL
    UNION ALL
    SELECT 'api_responses', 'body', 'not_null', 1 FROM api_responses WHERE body IS NULL
    UNION ALL
    SELECT 'raw_matches', 'winner', 'accepted_values', count(*) FROM raw_matches
    WHERE winner NOT IN ('HOME_TEAM', 'AWAY_TEAM', 'DRAW') GROUP BY winner
    UNION ALL
    SELECT 'api_responses', 'http_status', 'accepted_values', count(*) FROM api_responses
    WHERE http_status <> 200 GROUP BY http_status
    UNION ALL
    SELECT 'raw_matches', 'away_team_id', 'relationships', count(*)
    FROM raw_matches AS guest
    ANTI JOIN raw_matches AS host ON host.home_team_id = guest.away_team_id
    WHERE away_team_id IS NOT NULL GROUP BY away_team_id
    UNION ALL
    SELECT 'raw_matches', 'competition', 'relationships', count(*)
    FROM raw_matches ANTI JOIN standings_docs USING (competition) GROUP BY competition
)
SELECT table_name, column_names, check_name, count(occurrences) AS failures,
    coalesce(sum(occurrences), 0)::BIGINT AS failing_rows, failures = 0 AS passed
FROM (
    VALUES ('raw_matches', 'match_id,ingested_at', 'unique'),
        ('standings_docs', 'competition,ingested_at', 'unique'),
        ('api_responses', 'response_id', 'unique'), ('raw_matches', 'match_timestamp', 'not_null'),
        ('match_envelopes', 'data.matches', 'not_null'), ('api_responses', 'body', 'not_null'),
        ('raw_matches', 'winner', 'accepted_values'),
        ('api_responses', 'http_status', 'accepted_values'),
        ('raw_matches', 'away_team_id', 'relationships'),
        ('raw_matches', 'competition', 'relationships')
) AS tests (table_name, column_names, check_name)
LEFT JOIN failing USING (table_name, column_names, check_name)
GROUP BY table_name, column_names, check_name
