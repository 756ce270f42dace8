SELECT 'stg_matches' AS model, 'staging' AS layer, 'view' AS stored_as, count(*) AS row_count,
    count(DISTINCT match_id) AS distinct_ids, sum(total_goals)::BIGINT AS goals,
    NULL::BIGINT AS points
FROM $stg_matches
UNION ALL
SELECT 'int_match_results', 'intermediate', 'table', count(*), count(DISTINCT match_id),
    sum(total_goals)::BIGINT, sum(home_points + away_points)::BIGINT
FROM $int_match_results
UNION ALL
SELECT 'fct_matches', 'mart', 'table', count(*), count(DISTINCT match_id),
    sum(total_goals)::BIGINT, sum(home_points + away_points)::BIGINT
FROM $fct_matches
UNION ALL
SELECT 'dim_teams', 'mart', 'table', count(*), count(DISTINCT team_id),
    sum(total_goals_scored)::BIGINT, sum(total_points)::BIGINT
FROM $dim_teams
