SELECT envelope_id, entry_index, year, month FROM $delivered_entries
