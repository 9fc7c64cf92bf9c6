"""Queries that reconcile stored data with received data."""
