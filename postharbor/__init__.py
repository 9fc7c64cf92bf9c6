"""Collect, filter, store and monitor streams of short JSON posts with PySpark."""

__version__ = "0.1.0"
