SELECT competition, season, staged.*
FROM $stg_matches AS staged JOIN $current_matches USING (match_id)
