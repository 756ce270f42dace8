WITH documents AS (
    SELECT *, try(payload ->> 'season') AS season, try(payload -> '$.standings[*]') AS tables
    FROM standings_docs
), tables AS (
    SELECT standings_id, competition, season, generate_subscripts(tables, 1) - 1 AS table_index,
        unnest(tables) AS one
    FROM documents
), lines AS (
    SELECT * EXCLUDE (one), one ->> 'stage' AS stage, one ->> 'type' AS table_type,
        generate_subscripts(one -> '$.table[*]', 1) - 1 AS line_index,
        unnest(one -> '$.table[*]') AS line
    FROM tables
)
SELECT standings_id, table_index::INT AS table_index, line_index::INT AS line_index, competition,
    TRY_CAST(season AS INT) AS season, stage, table_type,
    TRY_CAST(line ->> 'position' AS BIGINT) AS position,
    TRY_CAST(line ->> '$.team.id' AS BIGINT) AS team_id,
    line ->> '$.team.name' AS team_name,
    TRY_CAST(line ->> 'played' AS BIGINT) AS played,
    TRY_CAST(line ->> 'points' AS BIGINT) AS points,
    TRY_CAST(line ->> 'goalDifference' AS BIGINT) AS goal_difference
FROM lines
