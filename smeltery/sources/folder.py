"""List and read the files under a folder as DataFrames.

Rows have `file_name` (the relative path), `size_bytes`, `modified_ms` and `landed_at` (the modification time in UTC).
Filters on these columns are pushed down to the file listing, so Spark does not open non-matching files.
"""

from codecs import BOM_UTF8
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    substr,
    unix_millis,
    when,
)

from smeltery.operators.numbering import add_row_numbers
from smeltery.sources import mounted
from smeltery.storage import filesystem
from smeltery.storage.scratch import materialize

# Above this file count, a mounted folder is read in tasks instead of indexed on the driver. Both return the same rows.
MAX_INDEXED_FILES = 10_000

_PACKED_TABLE_PATTERN = r"\Alanded_\w+\.parquet(/|\z)"
_CHECKSUM_FILE_PATTERN = r"(\A|/)\.[^/]*\.crc\z"


def is_hidden() -> Column:
    """Return whether a path segment of `file_name` starts with `.` or `_`, or the file is still being copied.

    Spark's readers skip these files.
    """
    return col("file_name").rlike(r"(\A|/)[._]|\._COPYING_\z")


class Folder:
    """A folder whose files are listed recursively once, at construction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._path = spark, path
        self._prefix_length = len(filesystem.absolute_path(spark, path).rstrip("/")) + 1
        self._mount = filesystem.mounted_folder(spark, path)
        self.listing = self._list().filter(
            ~col("file_name").rlike(_PACKED_TABLE_PATTERN)
        )
        n_files, self.largest_bytes = self.listing.selectExpr(
            "count(*)", "coalesce(max(size_bytes), 0)"
        ).first()
        self._is_crowded = n_files > MAX_INDEXED_FILES

    def contents(self, condition: Column, listing_df: DataFrame) -> DataFrame:
        """Read `file_name`, `landed_at` and `content` for non-empty listed files. All must satisfy `condition`."""
        if self._mount and self._is_crowded:
            return mounted.read_files(self._mount, listing_df.filter("size_bytes > 0"))
        return self._indexed.filter(condition).join(
            listing_df.select("file_name"), "file_name", "left_semi"
        )

    def pieces(
        self, condition: Column, file_names_df: DataFrame, separator: str
    ) -> DataFrame:
        """Read the named large files in parallel as numbered binary chunks. All must satisfy `condition`.

        Spark's text reader drops separators and a leading byte order mark (BOM). To restore them, the file size is
        used to infer whether the file had a BOM and a trailing separator.
        """
        # Each large file needs at least one task, so the driver must index these, but can skip the small files.
        file_names = (
            [row.file_name for row in file_names_df.collect()]
            if self._is_crowded
            else []
        )
        chunks_df = self._scan("text", *file_names, lineSep=separator).filter(condition)
        chunks_df = chunks_df.withColumns(
            {
                "piece": col("value").cast("binary"),
                "offset": monotonically_increasing_id(),
            }
        )
        chunks_df = chunks_df.select(
            "file_name", "landed_at", "size_bytes", "piece", "block", "offset"
        )
        # The chunks are read more than once, and Spark would recompute the file splits if the executor count changed.
        chunks_df = materialize(chunks_df.join(file_names_df, "file_name", "left_semi"))
        size_diff = F.max("size_bytes") - F.sum(octet_length("piece") + len(separator))
        file_stats_df = chunks_df.groupBy("file_name").agg(
            count("*").alias("n_pieces"), size_diff.alias("unexplained")
        )
        has_bom = col("unexplained") > 0
        has_trailing_separator = col("unexplained").isin(0, len(BOM_UTF8))
        prefix = when(has_bom & (col("piece_no") == 1), BOM_UTF8).otherwise(b"")
        suffix = when(
            has_trailing_separator | (col("piece_no") < col("n_pieces")),
            separator.encode(),
        ).otherwise(b"")
        numbered_df = add_row_numbers(chunks_df, "piece_no", within=["file_name"]).join(
            materialize(file_stats_df), "file_name"
        )
        return numbered_df.select(
            "file_name",
            "landed_at",
            "piece_no",
            concat(prefix, "piece", suffix).alias("piece"),
        )

    def name_of(self, path: Column) -> Column:
        """Convert a full path to a `file_name` relative to this folder."""
        return substr(
            regexp_replace(path, r"\A[^:/]+:(//[^/]*)?", ""),
            lit(self._prefix_length + 1),
        )

    def _list(self) -> DataFrame:
        if not self._mount:
            return materialize(
                self._described(filesystem.files_under(self.spark, self._path)).drop(
                    "path"
                )
            )
        files_df = mounted.list_files(self.spark, self._mount).withColumn(
            "landed_at", _landed_at()
        )
        if filesystem.hides_checksum_files(self.spark, self._path):
            return files_df.filter(~col("file_name").rlike(_CHECKSUM_FILE_PATTERN))
        return files_df

    @cached_property
    def _indexed(self) -> DataFrame:
        return self._scan("binaryFile")

    def _scan(self, file_format: str, *file_names: str, **options: str) -> DataFrame:
        paths = [f"{self._path}/{name}" for name in file_names] or [self._path]
        reader = self.spark.read.options(recursiveFileLookup=True, **options)
        scan_df = reader.load(list(map(filesystem.literal_path, paths)), file_format)
        metadata_columns = {
            # Spark reports paths percent-encoded, but leaves plus signs unescaped.
            "path": expr("url_decode(replace(_metadata.file_path, '+', '%2B'))"),
            "size_bytes": col("_metadata.file_size"),
            "modified_ms": unix_millis("_metadata.file_modification_time"),
            "block": col("_metadata.file_block_start"),
        }
        return self._described(scan_df.withColumns(metadata_columns))

    def _described(self, files_df: DataFrame) -> DataFrame:
        return files_df.withColumns(
            {"file_name": self.name_of(col("path")), "landed_at": _landed_at()}
        )


def _landed_at() -> Column:
    return expr("timestampadd(MILLISECOND, modified_ms, TIMESTAMP_NTZ'1970-01-01')")
