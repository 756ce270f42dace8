WITH teams AS (
    SELECT competition, season, team_id, points, goal_difference,
        list(team_id) OVER (PARTITION BY competition, season, points, goal_difference) AS tied
    FROM $league_tables
), mini AS (
    SELECT competition, season, team_id, teams.points, goal_difference, len(tied) AS tied_teams,
        sum(if(opponent_id <> team_id AND opponent_id IN tied, played.points, 0))::BIGINT
            AS mini_points,
        sum(if(opponent_id <> team_id AND opponent_id IN tied, margin, 0))::BIGINT
            AS mini_goal_difference
    FROM teams JOIN $played_sides AS played USING (competition, season, team_id)
    GROUP BY ALL
)
SELECT *,
    rank() OVER (
        PARTITION BY competition, season
        ORDER BY points DESC, goal_difference DESC, mini_points DESC, mini_goal_difference DESC
    ) AS position
FROM mini
