SELECT * EXCLUDE (stage, home_team_short, away_team_short, ingested_at, execution_date)
FROM $int_match_results
