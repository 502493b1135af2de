"""CLI entry point for ``python -m wearwatch``."""

from wearwatch.cli import main

main()
