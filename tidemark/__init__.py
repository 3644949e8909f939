"""Spark jobs for master data refresh, report datasets and server log tables."""

__version__ = "0.1.0"
