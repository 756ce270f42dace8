SELECT * EXCLUDE (envelope_id, entry_index, year, month),
    year(coalesce(match_timestamp, execution_date::DATE) - INTERVAL 6 MONTH)::INT AS season
FROM $accepted_entries
