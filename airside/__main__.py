"""Entry point for ``python -m airside`` and for ``spark-submit``."""

from airside.cli import main

main()
