WITH staged AS (SELECT *, competition AS league FROM $current_entries)
SELECT * RENAME (league AS competition) FROM $ranked_teams
