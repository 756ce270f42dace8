FROM $accepted_entries
