"""Ingest, profile, clean, test and segment very large tables on Apache Spark."""

__version__ = "0.1.0"
