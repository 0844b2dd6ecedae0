"""Data-quality reports for each layer: the feed, the raw layer and the warehouse."""
