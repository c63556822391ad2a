"""Batch jobs that orchestrate the other packages and publish tables: load, refresh, scoring, ingestion, exploration."""
