"""Entity resolution for team ids and names that refer to the same club."""
