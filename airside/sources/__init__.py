"""Data sources and sinks: datasets, CSV files, stored tables, topics and databases."""
