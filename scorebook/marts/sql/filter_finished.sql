FROM $stg_matches WHERE status = 'FINISHED'
