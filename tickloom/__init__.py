"""Market data analytics on Spark: ingest raw trade and quote feeds into tables for querying and analysis."""

__version__ = "0.1.0"
