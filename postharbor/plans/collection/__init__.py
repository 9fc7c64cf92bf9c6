"""Queries on the raw feed and the collector."""
