"""Batch jobs that prepare, import, audit, publish, serve and maintain the tables."""
