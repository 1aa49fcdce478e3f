"""Shared test data, brute-force reference parsers and comparison helpers."""
