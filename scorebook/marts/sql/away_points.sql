SELECT match_id, home_result, away_points FROM $int_match_results
