"""Ingestion, storage and analytics of advertising events on Apache Spark."""

__version__ = "0.1.0"
