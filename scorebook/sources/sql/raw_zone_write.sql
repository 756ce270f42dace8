SELECT * EXCLUDE (response_id) FROM $wrap_envelope
