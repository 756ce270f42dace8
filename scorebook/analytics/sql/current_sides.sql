-- The sides of all current matches.
WITH matches AS $current_matches
FROM $sides
