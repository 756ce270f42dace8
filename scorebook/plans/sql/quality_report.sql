SELECT model, column_name, check_name, count(occurrences) AS failures, failures = 0 AS passed
FROM (
    VALUES ('stg_matches', 'match_id', 'unique'), ('stg_matches', 'match_id', 'not_null'),
        ('stg_matches', 'home_team_id', 'not_null'), ('stg_matches', 'away_team_id', 'not_null'),
        ('stg_matches', 'status', 'accepted_values'),
        ('dim_teams', 'team_id', 'unique'), ('dim_teams', 'team_id', 'not_null'),
        ('dim_teams', 'total_points', 'not_null'),
        ('fct_matches', 'match_id', 'unique'), ('fct_matches', 'match_id', 'not_null')
) AS tests (model, column_name, check_name)
LEFT JOIN $quality_failures USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
