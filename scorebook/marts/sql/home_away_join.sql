FROM $home_stats JOIN (SELECT * EXCLUDE (team_name) FROM $away_stats) USING (team_id)
