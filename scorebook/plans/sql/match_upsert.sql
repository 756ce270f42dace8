WITH stored AS $stg_matches, applied AS (
    SELECT entry.* EXCLUDE (competition),
        if(stored.match_id IS NULL, 'INSERTED', 'UPDATED') AS action
    FROM $current_entries AS entry LEFT JOIN stored USING (match_id)
    WHERE stored.match_id IS NULL OR entry.ingested_at > stored.ingested_at
)
SELECT *, 'KEPT' AS action FROM stored ANTI JOIN applied USING (match_id)
UNION ALL BY NAME
FROM applied
