"""CLI entry point for ``python -m smeltery`` and ``spark-submit``."""

from smeltery.cli import main

main()
