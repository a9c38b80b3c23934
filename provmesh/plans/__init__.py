"""Composite jobs: ingest, silver, gold and the end-to-end refresh."""
