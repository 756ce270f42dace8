WITH versions AS (
    SELECT *,
        if(status = 'FINISHED', coalesce(MAP {'WIN': 3, 'DRAW': 1}[home_result], 0), 0)
            AS home_points,
        if(status = 'FINISHED', coalesce(MAP {'LOSS': 3, 'DRAW': 1}[home_result], 0), 0)
            AS away_points
    FROM $match_versions
)
SELECT match_id, later.seen_at AS changed_at,
    if(later.status = 'FINISHED', 'CORRECTED', 'WITHDRAWN') AS kind, later.status AS new_status,
    earlier.home_score AS old_home_score, earlier.away_score AS old_away_score,
    later.home_score AS new_home_score, later.away_score AS new_away_score,
    (later.home_points - earlier.home_points)::BIGINT AS home_points_change,
    (later.away_points - earlier.away_points)::BIGINT AS away_points_change
FROM versions AS earlier JOIN versions AS later USING (match_id)
WHERE later.version = earlier.version + 1 AND earlier.status = 'FINISHED' AND (
    later.status IS DISTINCT FROM earlier.status
    OR later.home_score IS DISTINCT FROM earlier.home_score
    OR later.away_score IS DISTINCT FROM earlier.away_score
    OR later.home_result IS DISTINCT FROM earlier.home_result
)
