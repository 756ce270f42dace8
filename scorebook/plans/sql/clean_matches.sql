WITH files AS (FROM match_files), envelopes AS (
    SELECT ingested_at, execution_date, data FROM $checked_files WHERE reason IS NULL
)
SELECT * EXCLUDE (entry_index) FROM $cleaned_entries
