SELECT match_id, home_result, home_points FROM $int_match_results
