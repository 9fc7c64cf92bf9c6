"""Queries on the keyword filter: its behavior, false negatives and possible replacements."""
