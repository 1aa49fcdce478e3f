"""Smeltery transforms dirty XML, CSV and JSON sales feeds into a star schema on Apache Spark."""

__version__ = "0.1.0"
