"""Helpers for writing and reading input tables without Spark."""

import os
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from smeltery.sources.feeds import ALL_FEEDS
from smeltery.sources.stage import CSV, DIALECTS, JSON, XML

SCHEMAS = {
    **{f"raw_{feed.name}": feed.schema for feed in ALL_FEEDS},
    **{
        f"landed_{file_format.name}": file_format.schema
        for file_format in (XML, CSV, JSON, DIALECTS)
    },
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_LINEAGE_DEFAULTS = {
    "file_name": "earlier.csv",
    "ingested_at": datetime(2024, 1, 1),
    "landed_at": datetime(2025, 1, 1),
}


def to_arrow_table(rows, schema):
    """Convert row dicts to an Arrow table. Missing lineage columns get defaults; other missing values are null."""
    fields = [
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(
        [{**_LINEAGE_DEFAULTS, **row} for row in rows], pa.schema(fields)
    )


def write_tables(folder, **rows_by_table):
    """Write all input tables to `folder`, empty unless rows are given, and return its path."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def append_to_tables(folder, **rows_by_table):
    """Append one Parquet file to each named table in a streaming source folder."""
    for name, rows in rows_by_table.items():
        table_dir = Path(folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_loose_files(folder, files):
    """Write each file record as a standalone file with `landed_at` as its mtime, and return the folder's path."""
    Path(folder).mkdir(exist_ok=True)
    for file in files:
        path = Path(folder, file["file_name"])
        content = file["content"]
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        mtime = (
            file.get("landed_at", _LINEAGE_DEFAULTS["landed_at"])
            .replace(tzinfo=timezone.utc)
            .timestamp()
        )
        os.utime(path, (mtime, mtime))
    return str(folder)
