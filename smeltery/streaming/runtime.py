"""Streaming sources and helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from smeltery.sources.feeds import Feed
from smeltery.sources.raw import FeedReader, raw_table_path, prepare_raw_scan
from smeltery.sources.stage import FileKind, FileSet, LooseFiles, PackedFiles
from smeltery.storage import filesystem
from smeltery.storage.scratch import scratch_scope
from smeltery.storage.table import TableFolder

# With the default maxFileAge, Spark silently skips files more than a week older than the newest file it has seen.
_SOURCE_OPTIONS = {"maxFilesPerTrigger": "10000", "maxFileAge": "36500d"}


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: TableFolder,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its batch ID.

    `process_batch` must be idempotent, because the last batch may be replayed after a crash. The checkpoint is
    stored inside the `target` table's folder to keep the two in sync.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.start(checkpointLocation=f"{target.folder}/_progress")


def read_raw_streams(spark: SparkSession, folder: str) -> FeedReader:
    """Return a reader that streams Parquet files as they are added to the raw tables in `folder`."""

    def read_feed(feed: Feed) -> DataFrame:
        return prepare_raw_scan(
            _read_parquet_stream(spark, raw_table_path(folder, feed), feed.schema), feed
        )

    return read_feed


def start_stage_stream(
    stage_folder: str,
    kind: FileKind,
    load: Callable[[FileSet], object],
    target: TableFolder,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that passes newly staged files of the given kind, packed or loose, to `load`.

    For loose files, only the file listing is streamed, so `load` can still split a large file across tasks. Spark
    omits empty files from micro-batches, so all empty files are added to every batch.
    """
    spark = target.spark
    packed_path = kind.packed_table(stage_folder)
    if filesystem.exists(spark, packed_path):
        packed_stream = _read_parquet_stream(spark, packed_path, kind.schema)
        return start(
            packed_stream,
            lambda batch_df, _: load(PackedFiles(batch_df)),
            target,
            interval,
        )

    @scratch_scope()
    def load_listed_files(batch_df: DataFrame, _: int) -> None:
        files = LooseFiles.in_folder(spark, stage_folder, kind)
        new_file_names = batch_df.select(
            files.folder.name_of(col("path")).alias("file_name")
        )
        load(files.named(files.empty_names().union(new_file_names)))

    listing_stream = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(
            filesystem.literal_path(stage_folder),
            recursiveFileLookup=True,
            **_SOURCE_OPTIONS,
        )
        .select("path")
    )
    return start(listing_stream, load_listed_files, target, interval)


def _read_parquet_stream(
    spark: SparkSession, table_path: str, schema: str
) -> DataFrame:
    if not filesystem.exists(spark, table_path):
        raise FileNotFoundError(f"There is no table at {table_path}")
    # A table may be a single file, which the streaming file source accepts only as a glob pattern.
    parent, _, name = filesystem.literal_path(table_path).rpartition("/")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **_SOURCE_OPTIONS
    )
    return reader.parquet(f"{parent}/{{{name}}}")
