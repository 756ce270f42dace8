WITH instants (as_of) AS (
    VALUES (TIMESTAMP '2024-02-01'), (TIMESTAMP '2025-02-01'), (TIMESTAMP '2026-02-01')
), matches AS (
    SELECT DISTINCT ON (as_of, match_id) *
    FROM $match_rows JOIN instants ON seen_at <= as_of
    ORDER BY age
)
SELECT as_of, competition, season, team_id, count(*) AS played, sum(points)::BIGINT AS points,
    sum(margin)::BIGINT AS goal_difference,
    rank() OVER (
        PARTITION BY as_of, competition, season ORDER BY sum(points) DESC, sum(margin) DESC
    ) AS position
FROM $sides
WHERE status = 'FINISHED'
GROUP BY as_of, competition, season, team_id
