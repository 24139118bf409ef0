"""Batch jobs that write the report, its exports and persisted tables, and route ingested lines."""
