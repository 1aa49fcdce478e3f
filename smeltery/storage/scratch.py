"""Scratch space for intermediate results on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from smeltery.storage import filesystem
from smeltery.storage.parquet import create_writer

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "made_in_scope"
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, under `spark.checkpoint.dir`."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/smeltery-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a new scratch folder and read it back, so that it is computed only once.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "rows")
    create_writer(df).parquet(folder, mode="errorifexists", partitionBy=partition_by)
    _scoped_scratch_folders.get([]).append((spark, folder))
    return spark.read.schema(df.schema).parquet(filesystem.literal_path(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the folders that `materialize` created within the block or decorated function.

    Intended for steps that write their results to storage: no DataFrame reading those folders may outlive the scope.
    """
    scratch_folders = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for spark, folder in scratch_folders:
            fs, path = filesystem.get_fs_and_path(spark, folder)
            fs.delete(path, True)
