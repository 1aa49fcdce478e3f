"""Access to the staging directory, where incoming files land.

The stage holds either raw (loose) files, or Parquet tables named `landed_<kind>.parquet` that pack one file per
row, which scales to millions of small files. Loads read both layouts through the `FileSet` interface.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from smeltery.operators.relational import conform_to_schema, union_by_name
from smeltery.sources.feeds import TRANSACTIONS, file_name_ends_with
from smeltery.sources.folder import Folder, is_hidden
from smeltery.storage import filesystem
from smeltery.storage.scratch import materialize

# Loose files up to this size are read by a single task. The choice of reader does not affect the output.
MAX_UNSPLIT_BYTES = 32 * 2**20

_MAX_NAMED_BUNDLES = 10_000
_ARRIVAL_SCHEMA = "file_name string, landed_at timestamp_ntz"


class FileTooLargeError(ValueError):
    """Raised when a job needs a file's content as a single value but the file exceeds the size limit."""


@dataclass(frozen=True)
class FileKind:
    """A file format, defined by its file name suffixes and the schema of its packed table."""

    name: str
    endings: tuple[str, ...]
    schema: str = f"{_ARRIVAL_SCHEMA}, content string"

    def packed_table(self, stage_dir: str) -> str:
        """Return the path where the stage would store this format's packed table."""
        return f"{stage_dir}/landed_{self.name}.parquet"


XML = FileKind("xml", TRANSACTIONS.endings)
CSV = FileKind("csv", (".csv", ".CSV"))
JSON = FileKind("json", (".json", ".jsonl"))
DIALECTS = FileKind(
    "dialects",
    (".dat",),
    f"{_ARRIVAL_SCHEMA}, field_sep string, quote_char string, charset string, content binary",
)
ALL_KINDS = (XML, CSV, JSON, DIALECTS)


def is_of_kind(kind: FileKind) -> Column:
    """Match loose files by format. Unknown suffixes count as CSV with no feed, so audits still list them."""
    if kind is not CSV:
        return file_name_ends_with(kind.endings)
    return ~file_name_ends_with(
        tuple(
            suffix
            for other in ALL_KINDS
            if other is not CSV
            for suffix in other.endings
        )
    )


class FileSet(ABC):
    """A set of staged files. File names are unique, and files are immutable once they land."""

    @abstractmethod
    def names(self) -> DataFrame:
        """Return the `file_name` of every file without reading any content."""

    @abstractmethod
    def whole(self) -> DataFrame:
        """Return one row per file, including empty files, in the format's schema. May raise `FileTooLargeError`."""

    def with_sizes(self) -> DataFrame:
        """Return the rows of `whole` with an added `size_bytes` column."""
        return self.whole().withColumn(
            "size_bytes", octet_length("content").cast("bigint")
        )

    def by_size(self) -> tuple["FileSet", "LooseFiles | None"]:
        """Split into files that `whole` can read and oversized files, if any, that must be read in chunks."""
        return self, None

    def inventory(self) -> DataFrame:
        """Return `file_name`, `landed_at`, `size_bytes` and a `digest` that is equal for byte-identical files."""
        return self.with_sizes().select(
            "file_name", "landed_at", "size_bytes", sha2("content", 256).alias("digest")
        )

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return `file_name`, `landed_at`, `line_no` and `line_text` for every non-empty line.

        Lines end in LF or CRLF. Line numbers are 1-based and count empty lines.
        """

    @abstractmethod
    def ending_in(self, suffixes: tuple[str, ...]) -> "FileSet":
        """Filter to files whose name ends with one of the suffixes."""

    def routed(self, routes: Mapping[str, tuple[str, ...]]) -> dict[str, "FileSet"]:
        """Map each route to the files matching its suffixes. Reading all routes scans each file once."""
        return {route: self.ending_in(suffixes) for route, suffixes in routes.items()}

    @abstractmethod
    def named(self, names_df: DataFrame) -> "FileSet":
        """Filter to files whose name exactly matches a `file_name` in `names_df`."""

    def without(self, excluded_df: DataFrame) -> "FileSet":
        """Exclude files whose name matches a `file_name` in `excluded_df`."""
        return self.named(self.names().join(excluded_df, "file_name", "left_anti"))


class PackedFiles(FileSet):
    """A file set backed by a DataFrame with one row per file."""

    def __init__(self, files_df: DataFrame):
        self._files = files_df

    def names(self) -> DataFrame:
        return self._files.select("file_name")

    def whole(self) -> DataFrame:
        return self._files

    def lines(self) -> DataFrame:
        return (
            self._files.selectExpr(
                "*",
                r"posexplode(split(replace(content, '\r\n', '\n'), '\n')) AS (n, line_text)",
            )
            .filter("line_text <> ''")
            .withColumn("line_no", expr("n + 1L"))
            .drop("content", "n")
        )

    def ending_in(self, suffixes: tuple[str, ...]) -> FileSet:
        return type(self)(self._files.filter(file_name_ends_with(suffixes)))

    def routed(self, routes: Mapping[str, tuple[str, ...]]) -> dict[str, FileSet]:
        # Partition by route first: row groups mix routes, so each route's filter would otherwise scan all content.
        route = coalesce(
            *[
                when(file_name_ends_with(suffixes), name)
                for name, suffixes in routes.items()
            ]
        )
        partitioned_df = materialize(
            self._files.withColumn("route", route).filter("route IS NOT NULL"), "route"
        )
        return {
            name: PackedFiles(partitioned_df.filter(col("route") == name).drop("route"))
            for name in routes
        }

    def named(self, names_df: DataFrame) -> FileSet:
        # Materializing tells Spark the size of the name list, so it can broadcast a small one and not shuffle content.
        return PackedFiles(
            self._files.join(
                materialize(names_df.select("file_name")), "file_name", "left_semi"
            )
        )


class PackedTable(PackedFiles):
    """Packed files backed by a stored table, so selecting by name can prune the Parquet files scanned."""

    def named(self, names_df: DataFrame) -> FileSet:
        bundle = col("_metadata.file_name")
        locations_df = self._files.select("file_name", bundle.alias("bundle"))
        matched_df = materialize(locations_df.join(names_df, "file_name", "left_semi"))
        bundles = [
            row.bundle
            for row in matched_df.select("bundle")
            .distinct()
            .head(_MAX_NAMED_BUNDLES + 1)
        ]
        pruned_df = (
            self._files.filter(bundle.isin(bundles))
            if len(bundles) <= _MAX_NAMED_BUNDLES
            else self._files
        )
        return PackedFiles(pruned_df.join(matched_df, "file_name", "left_semi"))


@dataclass(frozen=True, eq=False)
class LooseFiles(FileSet):
    """Files of one format in a directory tree. Large files are read in parallel by multiple tasks.

    `listing` is an exact snapshot of the set, so a load neither reads nor records files that land while it runs.
    `may_belong` is a pruning predicate on name, size and modification time. Every listed file satisfies it, and it
    lets Spark skip most other files.
    """

    folder: Folder
    kind: FileKind
    listing: DataFrame
    may_belong: Column

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str, kind: FileKind) -> "LooseFiles":
        """Return all files of the given format currently under `path`."""
        folder = Folder(spark, path)
        return cls(folder, kind, folder.listing, lit(True))._where(is_of_kind(kind))

    def names(self) -> DataFrame:
        return self._readable().select("file_name")

    def empty_names(self) -> DataFrame:
        """Return the names of zero-byte files, which all of Spark's readers skip."""
        return self._where(col("size_bytes") == 0).names()

    def whole(self) -> DataFrame:
        within_limit, oversized = self.by_size()
        if oversized:
            raise FileTooLargeError(
                f"{oversized.names().first()[0]} is too large to be read as one value"
            )
        empty_files_df = (
            self._readable().filter("size_bytes = 0").withColumn("content", lit(b""))
        )
        contents_df = self.folder.contents(within_limit.may_belong, self._readable())
        return conform_to_schema(
            union_by_name([contents_df, empty_files_df]),
            StructType.fromDDL(self.kind.schema),
        )

    def by_size(self) -> tuple["LooseFiles", "LooseFiles | None"]:
        return self._apart_at(self._max_whole_bytes())

    def inventory(self) -> DataFrame:
        """Return the file inventory, including hidden files with a null digest."""
        within_limit, oversized = self.by_size()
        inventory_dfs = [
            FileSet.inventory(within_limit),
            self.listing.filter(is_hidden()).drop("modified_ms"),
        ]
        if oversized:
            hashes = [
                bit_xor(xxhash64(lit(seed), "piece_no", "piece")) for seed in range(4)
            ]
            size = F.sum(octet_length("piece")).alias("size_bytes")
            digest = concat_ws("/", *hashes).alias("digest")
            inventory_dfs.append(
                oversized.pieces().groupBy("file_name", "landed_at").agg(size, digest)
            )
        return union_by_name(inventory_dfs)

    def lines(self) -> DataFrame:
        small, large = self._apart_at(min(MAX_UNSPLIT_BYTES, self._max_whole_bytes()))
        lines_df = PackedFiles(small.whole()).lines()
        if not large:
            return lines_df
        return union_by_name(
            [lines_df, decode_as_lines(large.pieces(), col("piece").cast("string"))]
        )

    def pieces(self, separator: str = "\n") -> DataFrame:
        """Split the raw bytes after each separator, returning `file_name`, `landed_at`, `piece_no` and `piece`."""
        return self.folder.pieces(self.may_belong, self.names(), separator)

    def ending_in(self, suffixes: tuple[str, ...]) -> FileSet:
        return self._where(file_name_ends_with(suffixes))

    def named(self, names_df: DataFrame) -> FileSet:
        matched_df = materialize(self.listing.join(names_df, "file_name", "left_semi"))
        # New files are usually the most recent, so filtering on their modification time range prunes the old ones.
        min_ms, max_ms = matched_df.agg(
            F.min("modified_ms"), F.max("modified_ms")
        ).first()
        return replace(self, listing=matched_df)._where(
            col("modified_ms").between(min_ms, max_ms)
        )

    def _where(self, condition: Column) -> "LooseFiles":
        return replace(
            self,
            listing=self.listing.filter(condition),
            may_belong=self.may_belong & condition,
        )

    def _apart_at(self, max_bytes: int) -> tuple["LooseFiles", "LooseFiles | None"]:
        small = self._where(col("size_bytes") <= max_bytes)
        large = self._where(col("size_bytes") > max_bytes)
        return small, (
            None
            if self.folder.largest_bytes <= max_bytes or large.names().isEmpty()
            else large
        )

    def _max_whole_bytes(self) -> int:
        return int(self.folder.spark.conf.get("spark.sql.sources.binaryFile.maxLength"))

    def _readable(self) -> DataFrame:
        return self.listing.filter(~is_hidden())


def decode_as_lines(chunks_df: DataFrame, text: Column) -> DataFrame:
    """Convert newline-terminated chunks to the `FileSet.lines` format. `text` is the expression decoding `piece`."""
    lines_df = chunks_df.withColumns(
        {"line_text": regexp_replace(text, r"\r?\n\z", ""), "line_no": col("piece_no")}
    )
    return lines_df.filter("line_text <> ''").drop("piece", "piece_no")


def get_staged_files(spark: SparkSession, stage_dir: str, kind: FileKind) -> FileSet:
    """Return the staged files of the given format.

    A loose file's name is its path relative to the stage, and its arrival time is its modification time in UTC. Names
    starting with a dot or an underscore are treated as incomplete uploads: they are listed but not loaded.
    """
    packed_path = kind.packed_table(stage_dir)
    if filesystem.exists(spark, packed_path):
        return PackedTable(
            spark.read.schema(kind.schema).parquet(filesystem.literal_path(packed_path))
        )
    return LooseFiles.in_folder(spark, stage_dir, kind)
