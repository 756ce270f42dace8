SELECT envelope_id, competition, execution_date,
    coalesce(len(data.matches), 0) AS match_count,
    coalesce(len([entry FOR entry IN data.matches IF entry.id IS NULL]), 0) AS null_id_count,
    CASE WHEN match_count = 0 THEN 'EMPTY' WHEN null_id_count > 0 THEN 'NULL_ID' ELSE 'PASSED' END
        AS verdict,
    if(verdict = 'PASSED', match_count, 0) AS accepted_rows
FROM match_envelopes
