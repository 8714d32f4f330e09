"""Append-only sinks: Parquet archives, ORC exports and the console."""
