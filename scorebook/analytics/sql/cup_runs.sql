WITH ties AS (
    SELECT *, (upper(trim(status)) IN ('FINISHED', 'AWARDED')) IS TRUE AS ended,
        (status IN ('SCHEDULED', 'TIMED', 'POSTPONED', 'IN_PLAY', 'PAUSED', 'SUSPENDED')) IS TRUE
            AS pending,
        coalesce(
            MAP {'FINAL': 2, 'SEMI_FINALS': 4, 'QUARTER_FINALS': 8}[stage],
            TRY_CAST(regexp_extract(stage, '^LAST_(\d+)$', 1) AS INT), 2147483647
        ) AS places
    FROM $current_sides
    WHERE stage <> 'LEAGUE' AND NOT starts_with(stage, 'DIVISION_')
), runs AS (
    SELECT competition, season, team_id, count(*) FILTER (ended) AS played,
        count(*) FILTER (ended AND result = 'W') AS won,
        count(*) FILTER (
            upper(trim(status)) = 'FINISHED' AND result = 'W' AND home_score = away_score
        ) AS shootout_wins
    FROM ties
    GROUP BY competition, season, team_id
), last_ties AS (
    SELECT DISTINCT ON (competition, season, team_id) *
    FROM ties
    ORDER BY places, ended DESC, pending DESC, match_timestamp DESC, match_id DESC, result DESC
), rounds AS (
    SELECT competition, season, places AS other_places, count(DISTINCT team_id) AS teams,
        bool_or(ended AND result = 'W' AND places = 2) AS crowned
    FROM ties
    GROUP BY ALL
)
SELECT competition, season, team_id, played, won, shootout_wins, stage AS last_stage,
    opponent_id AS last_opponent_id,
    CASE
        WHEN ended AND result = 'W' AND places = 2 THEN 'WINNER'
        WHEN ended AND result = 'L' OR bool_or(crowned) THEN 'ELIMINATED'
        WHEN bool_or(other_places < places AND teams >= other_places) THEN 'ELIMINATED'
        WHEN ended AND result = 'W' OR pending THEN 'ALIVE'
        WHEN bool_or(other_places < places) THEN 'ELIMINATED'
        ELSE 'UNDECIDED'
    END AS outcome
FROM runs
JOIN last_ties USING (competition, season, team_id)
JOIN rounds USING (competition, season)
GROUP BY competition, season, team_id, played, won, shootout_wins, stage, opponent_id, ended,
    pending, result, places
