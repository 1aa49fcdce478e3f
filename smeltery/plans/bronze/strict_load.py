"""Strict CSV ingestion that validates every line."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.operators.relational import union_by_name
from smeltery.plans.bronze.loading import load_csv_feed, find_new_csv_files
from smeltery.session import run_concurrently
from smeltery.sources.csv_lines import parse_csv
from smeltery.sources.feeds import CSV_FEEDS, Feed
from smeltery.sources.stage import CSV, FileSet, get_staged_files
from smeltery.storage.load_table import REJECTS, STRICT
from smeltery.storage.scratch import scratch_scope
from smeltery.storage.warehouse import Warehouse


class StrictLoadError(ValueError):
    """Raised when a strict load with `on_error="abort"` encounters an invalid line."""


@scratch_scope()
def load_continue_on_error(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    on_error: Literal["continue", "abort"] = "continue",
) -> DataFrame:
    """Load the CSV feeds in strict mode and return every rejected line with its reason.

    In addition to malformed quoting, this rejects wrong field counts and unparseable numbers. With
    `on_error="abort"`, an invalid line in any new file raises `StrictLoadError` before anything is written. Files
    loaded in lenient mode count as new in strict mode, and vice versa.
    """
    if on_error not in ("continue", "abort"):
        raise ValueError(f"on_error must be 'continue' or 'abort', not {on_error!r}")
    warehouse = Warehouse(spark, output_root)
    new_files = find_new_csv_files(
        get_staged_files(spark, folder, CSV), CSV_FEEDS, warehouse, STRICT
    )
    if on_error == "abort":
        _raise_on_rejected_lines(new_files)

    def load(feed: Feed) -> DataFrame:
        table = load_csv_feed(new_files[feed], feed, warehouse, mode=STRICT)
        return table.read(REJECTS).select(lit(feed.name).alias("feed"), "*")

    return union_by_name(run_concurrently(spark, load, CSV_FEEDS))


def _raise_on_rejected_lines(files_by_feed: Mapping[Feed, FileSet]) -> None:
    lines = union_by_name(
        parse_csv(files, feed, strict=True) for feed, files in files_by_feed.items()
    )
    rejected_line = (
        lines.filter("reason IS NOT NULL")
        .select("file_name", "line_no", "reason")
        .first()
    )
    if rejected_line:
        raise StrictLoadError(
            f"{rejected_line.reason} in {rejected_line.file_name}, line {rejected_line.line_no}"
        )
