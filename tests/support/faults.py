"""Fault injection for simulating a job that fails mid-run."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql.readwriter import DataFrameWriter


@contextmanager
def stopping_at(table, skip=0):
    """Fail a write to `table` after `skip` successful writes to it, and assert that the block raises.

    The failed write leaves data files but no _SUCCESS marker.
    """
    original_write = DataFrameWriter.parquet
    attempts = count()

    def write_with_failure(writer, path, *args, **options):
        if f"/{table}/" not in path or next(attempts) < skip:
            return original_write(writer, path, *args, **options)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False),
            path,
            *args,
            **options,
        )
        raise RuntimeError("stopped by the test")

    with patch.object(DataFrameWriter, "parquet", write_with_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
