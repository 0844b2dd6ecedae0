"""Data sources and sinks: the feed service, Parquet stores, the warehouse and SQL databases."""
