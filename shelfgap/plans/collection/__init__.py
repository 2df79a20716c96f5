"""Ingestion of collector output: paginated search responses and JSON product dumps."""
