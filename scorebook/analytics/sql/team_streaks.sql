WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_timestamp, match_id) AS number,
        count(*) OVER (PARTITION BY team_id) AS last_number
    FROM $dated_sides
), members AS (
    SELECT *, number - row_number() OVER (PARTITION BY team_id, kind ORDER BY number) AS run
    FROM numbered
    JOIN (
        VALUES ('WINNING', 'W'), ('UNBEATEN', 'W'), ('UNBEATEN', 'D'),
            ('LOSING', 'L'), ('WINLESS', 'D'), ('WINLESS', 'L')
    ) AS kinds (kind, result) USING (result)
), runs AS (
    SELECT team_id, kind, run, count(*) AS longest, min(match_timestamp) AS started_at,
        max(match_timestamp) AS ended_at, bool_or(number = last_number) AS ongoing
    FROM members
    GROUP BY ALL
)
SELECT DISTINCT ON (team_id, kind) team_id, kind, longest, started_at, ended_at,
    max(if(ongoing, longest, 0)) OVER (PARTITION BY team_id, kind) AS current_length
FROM runs
ORDER BY longest DESC, run
