-- The newest accepted entry of every delivered match.
WITH loaded AS (SELECT *, NULL AS season FROM $accepted_entries)
SELECT DISTINCT ON (match_id)
    * EXCLUDE (envelope_id, entry_index, match_date, year, month, season, seen_at, age)
    REPLACE (seen_at AS ingested_at)
FROM $numbered_rows
ORDER BY age
