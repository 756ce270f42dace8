-- The cleaned entries of a relation `envelopes`, which the caller defines, after its own columns.
SELECT * EXCLUDE (data, entry),
    entry.id AS match_id, entry.utcDate AS match_date, entry.status AS status,
    entry.matchday AS matchday, entry.stage AS stage,
    entry.homeTeam.id AS home_team_id, entry.homeTeam.name AS home_team_name,
    entry.homeTeam.shortName AS home_team_short,
    entry.awayTeam.id AS away_team_id, entry.awayTeam.name AS away_team_name,
    entry.awayTeam.shortName AS away_team_short,
    entry.score.fullTime.home AS home_score, entry.score.fullTime.away AS away_score,
    entry.score.halfTime.home AS home_score_ht, entry.score.halfTime.away AS away_score_ht,
    entry.score.winner AS winner,
    CASE
        WHEN match_date SIMILAR TO '\d{4}-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)'
            THEN timezone('UTC', TRY_CAST(match_date AS TIMESTAMPTZ))
        WHEN match_date SIMILAR TO '\d{4}-\d\d-\d\d(T[0-9:.]+)?'
            THEN TRY_CAST(match_date AS TIMESTAMP)
    END AS match_timestamp,
    home_score + away_score AS total_goals,
    coalesce(MAP {'HOME_TEAM': 'WIN', 'AWAY_TEAM': 'LOSS', 'DRAW': 'DRAW'}[winner], 'UNKNOWN')
        AS home_result,
    year(match_timestamp)::INT AS year, month(match_timestamp)::INT AS month
FROM (
    SELECT *, (generate_subscripts(data.matches, 1) - 1)::INT AS entry_index,
        unnest(data.matches) AS entry
    FROM envelopes
)
