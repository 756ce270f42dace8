SELECT 'league_tables' AS report, count(*) AS row_count FROM $league_tables
UNION ALL SELECT 'division_tables', count(*) FROM $division_tables
UNION ALL SELECT 'home_away_splits', count(*) FROM $home_away_splits
UNION ALL SELECT 'standings_by_matchday', count(*) FROM $standings_by_matchday
UNION ALL SELECT 'head_to_head_table', count(*) FROM $head_to_head_table
UNION ALL SELECT 'season_over_season', count(*) FROM $season_over_season
UNION ALL SELECT 'cup_runs', count(*) FROM $cup_runs
UNION ALL SELECT 'title_race', count(*) FROM $title_race
UNION ALL SELECT 'remaining_schedule_strength', count(*) FROM $remaining_schedule_strength
UNION ALL SELECT 'team_form', count(*) FROM $team_form
UNION ALL SELECT 'team_streaks', count(*) FROM $team_streaks
UNION ALL SELECT 'fixture_congestion', count(*) FROM $fixture_congestion
UNION ALL SELECT 'head_to_head_records', count(*) FROM $head_to_head_records
UNION ALL SELECT 'half_time_swings', count(*) FROM $half_time_swings
UNION ALL SELECT 'scoreline_distribution', count(*) FROM $scoreline_distribution
UNION ALL SELECT 'goals_calendar_rollup', count(*) FROM $goals_calendar_rollup
UNION ALL SELECT 'biggest_wins', count(*) FROM $biggest_wins
UNION ALL SELECT 'score_consistency_audit', count(*) FROM $score_consistency_audit
UNION ALL SELECT 'fixture_completeness', count(*) FROM $fixture_completeness
UNION ALL SELECT 'duplicate_fixtures', count(*) FROM $duplicate_fixtures
