SELECT competition, season, facts.*
FROM $fct_matches AS facts JOIN $current_matches USING (match_id)
