"""Monitoring queries for counters, traffic, and collector and ingest job health."""
