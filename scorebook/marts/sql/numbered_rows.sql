-- The rows of a relation `loaded`, which the caller defines, numbered from the newest on.
SELECT *, TRY_CAST(ingested_at AS TIMESTAMP) AS seen_at,
    row_number() OVER (
        ORDER BY TRY_CAST(ingested_at AS TIMESTAMP) DESC, ingested_at, execution_date, match_id,
            match_date, status, matchday, stage, home_team_id, home_team_name, home_team_short,
            away_team_id, away_team_name, away_team_short, home_score, away_score, home_score_ht,
            away_score_ht, winner, match_timestamp, total_goals, home_result, competition, season
    ) AS age
FROM loaded
WHERE match_id IS NOT NULL
