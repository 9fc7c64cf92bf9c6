"""CLI entry point for ``python -m postharbor`` and ``spark-submit``."""

from postharbor.cli import main

main()
