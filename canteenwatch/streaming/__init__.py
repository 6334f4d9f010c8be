"""Structured Streaming jobs: fact ingest and the three KPI publishers."""
