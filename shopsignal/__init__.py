"""Clickstream ingestion, session features and purchase-intent models as Spark jobs."""

__version__ = "0.1.0"
