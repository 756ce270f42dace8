SELECT match_id, ingested_at, TRY_CAST(ingested_at AS TIMESTAMP) AS ingested_time FROM raw_matches
