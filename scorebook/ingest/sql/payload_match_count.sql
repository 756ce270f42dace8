SELECT envelope_id, match_count FROM $batch_validation_gate
