SELECT competition, season, (row_number() OVER widest_first)::INT AS place, match_id,
    home_team_name, away_team_name, home_score, away_score, abs(home_score - away_score) AS margin
FROM $current_matches
WHERE status = 'FINISHED' AND home_score >= 0 AND away_score >= 0 AND home_score <> away_score
WINDOW widest_first AS (
    PARTITION BY competition, season
    ORDER BY abs(home_score - away_score) DESC, home_score + away_score DESC, match_id
)
QUALIFY place <= 10
