SELECT envelope.competition, ingested_at[1:10]::TIMESTAMP AS window_start, count(*) AS envelopes,
    sum(match_count)::BIGINT AS match_entries, count(*) FILTER (match_count = 0) AS empty_envelopes,
    count(*) FILTER (null_id_count > 0) AS null_id_envelopes,
    coalesce(sum(len([entry FOR entry IN data.matches IF entry.status = 'FINISHED'])), 0)::BIGINT
        AS finished_entries
FROM match_envelopes AS envelope JOIN $batch_validation_gate USING (envelope_id)
GROUP BY ALL
