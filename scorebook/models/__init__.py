"""Models trained on results: outcome probabilities, expected goals, forecasts and playing styles."""
