SELECT match_id, home_score, away_score, home_goal_diff FROM $int_match_results
