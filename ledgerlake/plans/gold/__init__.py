"""Gold layer: the fact table and dashboard aggregates."""
