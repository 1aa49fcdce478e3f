"""List and read a mounted folder on the executors.

Spark's readers index a folder on the driver, using memory for every file. This module keeps the listing in a DataFrame.
"""

import math
import os
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.operators.relational import literal_rows, union_by_name
from smeltery.storage.scratch import materialize

_ENTRIES_PER_BATCH = 4096
_BYTES_PER_BATCH = 4 * 2**20
_BYTES_PER_TASK = 128 * 2**20
_OPEN_COST_BYTES = 4096


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List `file_name`, `size_bytes` and `modified_ms` for all files under `root`. One task streams each folder."""
    # Pass names as bytes to avoid depending on the executor's locale.
    schema = StructType.fromDDL(
        "name binary, is_folder boolean, size_bytes bigint, modified_ms bigint"
    )
    arrow_schema = to_arrow_schema(schema)
    encoded_root = root.encode()

    def iter_entries(folder: bytes) -> Iterator[tuple]:
        with os.scandir(os.path.join(encoded_root, folder)) as entries:
            for entry in entries:
                # An upload may be renamed while it is being listed.
                with suppress(FileNotFoundError):
                    stat = entry.stat()
                    yield os.path.join(
                        folder, entry.name
                    ), entry.is_dir(), stat.st_size, stat.st_mtime_ns // 10**6

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for folder in batch["name"].to_pylist()
            for row in iter_entries(folder)
        )
        while chunk := list(islice(rows, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    level_dfs = [
        materialize(
            literal_rows(spark, [(b"",)], "name binary").mapInArrow(
                scan_folders, schema
            )
        )
    ]
    while not (folders_df := level_dfs[-1].where("is_folder").select("name")).isEmpty():
        repartitioned_df = folders_df.repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
        level_dfs.append(materialize(repartitioned_df.mapInArrow(scan_folders, schema)))
    files_df = union_by_name(level_dfs).where("NOT is_folder")
    return files_df.select(
        col("name").cast("string").alias("file_name"), "size_bytes", "modified_ms"
    )


def read_files(root: str, listing_df: DataFrame) -> DataFrame:
    """Read `file_name`, `landed_at` and `content` for the listed files.

    The result is materialized to scratch storage, as the optimizer would otherwise estimate its size from the listing.
    """
    encoded_root = root.encode()

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["file_name"].to_pylist(), start=1):
                with open(os.path.join(encoded_root, name), "rb") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if (
                    end == len(batch)
                    or buffered_bytes + batch["size_bytes"][end].as_py()
                    > _BYTES_PER_BATCH
                ):
                    metadata_batch = batch[end - len(contents) : end].drop_columns(
                        "size_bytes"
                    )
                    yield metadata_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    n_files, cost_bytes = listing_df.agg(
        count("*"), F.sum(col("size_bytes") + _OPEN_COST_BYTES)
    ).first()
    if not n_files:
        return listing_df.select("file_name", "landed_at", lit(b"").alias("content"))
    n_tasks = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(cost_bytes / _BYTES_PER_TASK),
    )
    metadata_df = listing_df.select(
        col("file_name").cast("binary"), "landed_at", "size_bytes"
    )
    repartitioned_df = metadata_df.repartition(min(n_files, n_tasks), "file_name")
    files_df = repartitioned_df.mapInArrow(
        read_contents, "file_name binary, landed_at timestamp_ntz, content binary"
    )
    return materialize(
        files_df.withColumn("file_name", col("file_name").cast("string"))
    )
