"""Persistent storage: the document store, the counter ledger, archives and their maintenance."""
