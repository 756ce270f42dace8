WITH staged AS $stg_matches
FROM $awarded_points
