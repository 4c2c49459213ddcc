"""Data quality: assertions, expectations, profiles and reconciliations."""
