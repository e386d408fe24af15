"""Models trained on the price history and the raw feeds."""
