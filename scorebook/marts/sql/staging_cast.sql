SELECT * EXCLUDE (match_date, competition, season)
    REPLACE (TRY_CAST(ingested_at AS TIMESTAMP) AS ingested_at)
FROM $loaded_rows
