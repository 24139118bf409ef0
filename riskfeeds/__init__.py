"""Spark jobs that turn the JSON feeds of three credit-data providers (JA, TZ, BR) into risk reports."""

__version__ = "0.1.0"
