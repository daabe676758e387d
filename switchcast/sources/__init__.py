"""Data sources and sinks: Parquet directories, SQL databases and shared scratch storage."""
