"""Queries on the landed files and the ingest job."""
