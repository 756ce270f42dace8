-- Every delivered entry, cleaned but not validated.
WITH envelopes AS (FROM match_envelopes)
SELECT * EXCLUDE (source) FROM $cleaned_entries
