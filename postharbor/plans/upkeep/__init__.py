"""Maintenance queries that repair, archive and restructure stored and landed data."""
