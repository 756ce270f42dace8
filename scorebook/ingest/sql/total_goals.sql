SELECT envelope_id, entry_index, home_score, away_score, total_goals FROM $delivered_entries
