SELECT * EXCLUDE (league_position) FROM $dim_teams
