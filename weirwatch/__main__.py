"""CLI entry point for ``python -m weirwatch`` and ``spark-submit``."""

from weirwatch.cli import main

main()
