"""Ingest, enrich and monitor message topics and landed files with PySpark."""

__version__ = "0.1.0"
