"""Readers of the landed inputs, the raw-layer ingest and the table store."""
