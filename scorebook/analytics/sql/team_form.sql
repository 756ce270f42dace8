SELECT team_id, match_id, match_timestamp, string_agg(result, '') OVER recent AS form,
    (sum(points) OVER recent)::BIGINT AS form_points,
    (sum(goals_for) OVER recent)::BIGINT AS form_goals_for,
    (sum(goals_against) OVER recent)::BIGINT AS form_goals_against
FROM $dated_sides
WINDOW recent AS (PARTITION BY team_id ORDER BY match_timestamp, match_id ROWS 4 PRECEDING)
