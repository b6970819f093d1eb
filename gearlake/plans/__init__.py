"""Warehouse storage and the ingest plans (load, transform, refresh, replay, full runs)."""
