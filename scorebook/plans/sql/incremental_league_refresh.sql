WITH earlier AS (
    WITH matches AS (
        SELECT DISTINCT ON (match_id) *
        FROM $match_rows
        WHERE execution_date < (SELECT max(execution_date) FROM raw_matches)
        ORDER BY age
    )
    FROM $short_tables
)
SELECT competition, season, team_id,
    earlier.played AS played_before, later.played AS played_after,
    earlier.points AS points_before, later.points AS points_after,
    earlier.position AS position_before, later.position AS position_after
FROM earlier FULL JOIN $league_tables AS later USING (competition, season, team_id)
WHERE played_before IS DISTINCT FROM played_after
    OR points_before IS DISTINCT FROM points_after
    OR position_before IS DISTINCT FROM position_after
