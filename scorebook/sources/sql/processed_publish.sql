SELECT * EXCLUDE (envelope_id, entry_index)
FROM $accepted_entries
WHERE execution_date = (SELECT max(execution_date) FROM match_envelopes)
