-- The team table of a relation `staged` that has a `league` column.
WITH totals AS $venue_totals, paired AS (
    SELECT league, team_id, host.team_name, host.matches AS home_matches,
        guest.matches AS away_matches, home_matches + away_matches AS total_matches,
        host.points + guest.points AS total_points,
        host.goals_scored + guest.goals_scored AS total_goals_scored,
        host.goals_conceded + guest.goals_conceded AS total_goals_conceded,
        total_goals_scored - total_goals_conceded AS goal_difference
    FROM totals AS host JOIN totals AS guest USING (league, team_id)
    WHERE host.venue = 'home' AND guest.venue = 'away'
)
SELECT *, rank() OVER best_first AS league_position
FROM paired
WINDOW best_first AS (PARTITION BY league ORDER BY total_points DESC, goal_difference DESC)
