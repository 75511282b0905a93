"""Structured Streaming jobs: export ingest, running status counts, monthly revenue."""
