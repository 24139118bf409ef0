"""Data sources and sinks: directories, landing tables, CSV files and persisted tables."""
