"""Parquet tables with atomic writes, and scratch storage. Table files are never deleted."""
