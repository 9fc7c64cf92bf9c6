"""Structured Streaming jobs. Each is checkpointed and can recover from a restart at any point."""
