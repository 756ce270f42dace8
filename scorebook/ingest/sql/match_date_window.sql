SELECT envelope_id, entry_index, match_id, match_timestamp, status, home_team_id, away_team_id
FROM $match_source
WHERE match_timestamp::DATE BETWEEN DATE '2026-03-07' AND DATE '2026-03-22'
