"""End-to-end pipelines that process landing files through every layer."""
