"""Small-file compaction for a stage. Listing and opening millions of small files takes longer than parsing them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.operators.relational import union_by_name
from smeltery.session import run_concurrently
from smeltery.sources.stage import ALL_KINDS, FileKind, FileSet, get_staged_files
from smeltery.storage import filesystem
from smeltery.storage.parquet import create_writer
from smeltery.storage.scratch import new_scratch_path, scratch_scope


@scratch_scope()
def pack_files(
    spark: SparkSession, files: FileSet, kind: FileKind, packed_stage: str
) -> None:
    """Append new files to the packed stage. Each file is one row, so an interrupted run leaves no partial files."""
    table_path = kind.packed_table(packed_stage)
    if filesystem.exists(spark, table_path):
        files = files.without(get_staged_files(spark, packed_stage, kind).names())
    create_writer(files.whole()).parquet(table_path, mode="append")


def pack_stage(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Copy a stage's new files into the packed stage at `output_root` and list all packed files."""
    packed_stage = output_root or new_scratch_path(spark, "stage")
    if packed_stage.rstrip("/") == folder.rstrip("/"):
        raise ValueError(
            "Pack into another folder: a stage's packed tables hide its loose files"
        )

    def pack(kind: FileKind) -> DataFrame:
        pack_files(spark, get_staged_files(spark, folder, kind), kind, packed_stage)
        packed_files = get_staged_files(spark, packed_stage, kind).with_sizes()
        return packed_files.select(
            lit(kind.name).alias("file_kind"), "file_name", "size_bytes", "landed_at"
        )

    return union_by_name(run_concurrently(spark, pack, ALL_KINDS))
