"""Models trained on the gold layer and evaluated on held-out data."""
