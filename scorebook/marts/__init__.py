"""The warehouse models: staged matches, results, the fact table and the team dimension."""
