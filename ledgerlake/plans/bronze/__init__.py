"""Bronze layer: lossless ingestion of landing files into string-typed tables."""
