WITH seasons AS (
    SELECT DISTINCT ON (team_id, season) team_id, season, competition, stage, count(*) AS played,
        sum(points) / count(*) AS points_per_match
    FROM $played_sides
    WHERE stage = 'LEAGUE' OR starts_with(stage, 'DIVISION_')
    GROUP BY team_id, season, competition, stage
    ORDER BY played DESC, competition, stage
)
SELECT this.*, earlier.competition AS previous_competition, earlier.stage AS previous_stage,
    earlier.points_per_match AS previous_points_per_match,
    CASE
        WHEN earlier.team_id IS NULL THEN 'NEW'
        WHEN this.competition = earlier.competition AND this.stage = earlier.stage THEN 'STAYED'
        ELSE 'MOVED'
    END AS movement
FROM seasons AS this
LEFT JOIN seasons AS earlier ON earlier.team_id = this.team_id AND earlier.season = this.season - 1
