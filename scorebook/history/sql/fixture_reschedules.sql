SELECT match_id, count(*) FILTER (moved) AS moves,
    arg_min(match_timestamp, version) AS first_kickoff,
    arg_max(match_timestamp, version) AS last_kickoff,
    date_sub('second', first_kickoff, last_kickoff) AS shift_seconds,
    max(seen_at) FILTER (moved) AS last_moved_at,
    date_trunc('month', first_kickoff) <> date_trunc('month', last_kickoff) AS changed_month
FROM (
    SELECT *,
        match_timestamp <> lag(match_timestamp) OVER (PARTITION BY match_id ORDER BY version)
            AS moved
    FROM $match_versions
    WHERE match_timestamp IS NOT NULL
)
GROUP BY match_id
HAVING moves > 0
