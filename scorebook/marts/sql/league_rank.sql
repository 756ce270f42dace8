FROM $dim_teams
