"""Structured Streaming jobs: continuous raw ingest, silver upserts and monthly totals."""
