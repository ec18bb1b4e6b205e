"""Command-line entry point for the corpus jobs."""

from airside.llm.cli import main

main()
