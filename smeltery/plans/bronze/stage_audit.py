"""Stage audit jobs: build a file manifest and quarantine malformed files for their senders to fix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from smeltery.operators.relational import union_by_name
from smeltery.operators.skew import with_group_totals
from smeltery.sources.csv_lines import split_data_lines
from smeltery.sources.feeds import CUSTOMERS_C, TRANSACTIONS, csv_feed_name
from smeltery.sources.json_lines import is_single_json_object
from smeltery.sources.stage import (
    CSV,
    DIALECTS,
    JSON,
    XML,
    FileKind,
    FileSet,
    get_staged_files,
)
from smeltery.sources.xml.documents import find_unrecoverable_files
from smeltery.storage.scratch import materialize, scratch_scope
from smeltery.storage.warehouse import Warehouse


@scratch_scope()
def stage_manifest(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Write a manifest of all landed files with their size, arrival time, feed and number of identical copies.

    Contents are read once and only their digests are shuffled. Hidden files, which are never loaded, have a null
    feed and copy count.
    """

    def build_inventory(kind: FileKind, feed: Column) -> DataFrame:
        files = _with_file_kind(get_staged_files(spark, folder, kind).inventory(), kind)
        is_visible = isnotnull("digest")
        digest = coalesce("digest", "file_name")
        return files.withColumns(
            {
                "feed": when(is_visible, feed),
                "counted": when(is_visible, 1),
                "digest": digest,
            }
        )

    columns = ["file_kind", "file_name", "size_bytes", "landed_at", "feed"]
    feed_by_kind = {
        XML: lit(TRANSACTIONS.name),
        CSV: csv_feed_name(),
        JSON: lit(TRANSACTIONS.name),
        DIALECTS: lit(CUSTOMERS_C.name),
    }
    files = materialize(
        union_by_name(
            build_inventory(kind, feed) for kind, feed in feed_by_kind.items()
        )
    )
    aggs = {"copies": (F.sum, col("counted"))}
    manifest = with_group_totals(
        files, ["file_kind", "digest"], aggs, spread_by=["file_name"]
    )
    return Warehouse(spark, output_root).store(
        "audit/stage_manifest", manifest.select(*columns, "copies")
    )


def find_malformed_files(
    xml_files: FileSet, csv_files: FileSet, json_files: FileSet
) -> DataFrame:
    """List unrecoverable XML files, and malformed CSV and JSON files with their bad line count and first bad line."""
    bad_csv_lines = split_data_lines(csv_files.lines()).filter("fields IS NULL")
    bad_json_lines = json_files.lines().filter(~is_single_json_object(col("line_text")))
    files_with_bad_lines = (
        union_by_name(
            [_with_file_kind(bad_csv_lines, CSV), _with_file_kind(bad_json_lines, JSON)]
        )
        .groupBy("file_kind", "file_name", "landed_at")
        .agg(count("*").alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
    )
    unrecoverable_xml = find_unrecoverable_files(xml_files).selectExpr(
        "file_name", "ingested_at AS landed_at"
    )
    return union_by_name(
        [files_with_bad_lines, _with_file_kind(unrecoverable_xml, XML)]
    )


@scratch_scope()
def quarantine_bad_files(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Write a report of malformed files for their senders and quarantine each file's full content."""
    warehouse = Warehouse(spark, output_root)
    staged = {kind: get_staged_files(spark, folder, kind) for kind in (XML, CSV, JSON)}
    report = warehouse.store(
        "quarantine/sender_list",
        find_malformed_files(staged[XML], staged[CSV], staged[JSON]),
    )
    malformed = {
        kind: staged[kind].named(report.filter(col("file_kind") == kind.name))
        for kind in staged
    }
    warehouse.store(
        "quarantine/files",
        union_by_name(
            _with_file_kind(files.whole(), kind) for kind, files in malformed.items()
        ),
    )
    return report


def _with_file_kind(df: DataFrame, kind: FileKind) -> DataFrame:
    return df.withColumn("file_kind", lit(kind.name))
