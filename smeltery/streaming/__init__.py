"""Structured Streaming jobs.

The `follow_*` and `start_*_stream` functions start a query that monitors a folder and updates warehouse tables.
Without a trigger `interval`, the query processes the available data and stops; either way it resumes from its
checkpoint. The corresponding `stream_*` job waits for the query to terminate and returns its output table.

Watermarks are not used, because corrections arrive months late and must never be dropped.
"""
