WITH staged AS (
    SELECT *, {competition: competition, season: season} AS league FROM $current_matches
)
SELECT league.competition, league.season, * EXCLUDE (league) FROM $ranked_teams
