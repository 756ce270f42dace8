FROM $loaded_rows WHERE home_team_id IS NULL
