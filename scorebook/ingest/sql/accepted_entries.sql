-- The cleaned entries of the envelopes that pass the gate.
FROM $delivered_entries
WHERE envelope_id IN (SELECT envelope_id FROM $batch_validation_gate WHERE verdict = 'PASSED')
