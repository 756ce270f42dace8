SELECT response_id, ingested_at, execution_date, 'feed.example' AS source, competition,
    coalesce(json_array_length(body, 'matches'), 0)::BIGINT AS match_count
FROM $landed_responses
