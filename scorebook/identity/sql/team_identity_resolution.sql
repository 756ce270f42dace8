WITH RECURSIVE matches AS (FROM raw_matches), bearers AS (
    SELECT DISTINCT competition, team_id,
        regexp_replace(trim(upper(team_name), ' '), ' +', ' ', 'g') AS name
    FROM $sides
), links AS (
    SELECT one.team_id, other.team_id AS other_id
    FROM bearers AS one JOIN bearers AS other USING (competition, name)
    WHERE name <> ''
), reached (team_id, origin) AS (
    SELECT team_id, team_id FROM bearers
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (team_id)
)
SELECT team_id, min(origin) AS club_id, count(*) OVER (PARTITION BY min(origin)) AS club_ids
FROM reached
GROUP BY team_id
