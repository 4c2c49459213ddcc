"""Data sources and sinks: landing files, databases and data lake tables."""
