"""Models trained on the ratings, each evaluated on held-out data."""
