SELECT * EXCLUDE (payload),
    try((payload ->> 'season')::INT) AS season,
    try((payload ->> '$.standings[0].table[0].team.id')::BIGINT) AS leader_id,
    try(payload ->> 'message') AS message
FROM standings_docs
