"""Spark jobs that prepare, load, validate and analyse an airport's flight, ticket and fleet data."""

__version__ = "0.1.0"
