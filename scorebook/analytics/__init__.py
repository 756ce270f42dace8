"""Standings and statistics computed from current matches (the latest record per match)."""
