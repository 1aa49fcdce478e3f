"""Lightweight, deterministic imputation models. Each is a table, trained by aggregation and applied with joins."""
