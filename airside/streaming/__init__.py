"""Structured Streaming jobs that incrementally update tables from the message topic."""
