-- Totals per league, venue, team and name of a relation `staged` that has a `league` column.
SELECT league, side.venue, side.team_id, side.team_name, count(*) AS matches,
    sum(side.earned)::BIGINT AS points, sum(side.own)::BIGINT AS goals_scored,
    sum(side.other)::BIGINT AS goals_conceded
FROM $awarded_points, LATERAL (
    VALUES ('home', home_team_id, home_team_name, home_points, home_score, away_score),
        ('away', away_team_id, away_team_name, away_points, away_score, home_score)
) AS side (venue, team_id, team_name, earned, own, other)
GROUP BY ALL
