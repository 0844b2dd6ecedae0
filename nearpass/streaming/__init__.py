"""Restartable Structured Streaming jobs over landed Parquet files."""
