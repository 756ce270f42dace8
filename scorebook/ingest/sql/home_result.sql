SELECT envelope_id, entry_index, winner, home_result FROM $delivered_entries
