SELECT * EXCLUDE (
    envelope_id, entry_index, competition, match_timestamp, total_goals, home_result, year, month
)
FROM $delivered_entries
