"""Shared logic for ingesting staged files into the Bronze tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from smeltery.operators.relational import union_by_name
from smeltery.session import run_concurrently
from smeltery.sources.csv_lines import parse_csv
from smeltery.sources.feeds import CSV_FEEDS, LINEAGE_SCHEMA, TRANSACTIONS, Feed
from smeltery.sources.stage import CSV, XML, FileKind, FileSet, get_staged_files
from smeltery.sources.xml.documents import (
    LOADED,
    RECOVERED,
    split_oversized_files,
    classify_files,
)
from smeltery.storage.load_table import (
    FILES,
    LENIENT,
    REJECTS,
    ROWS,
    SECTION,
    STRICT,
    LoadTable,
    union_sections,
)
from smeltery.storage.scratch import scratch_scope
from smeltery.storage.warehouse import Warehouse

REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, line_text string, reason string"
)
QUARANTINED_FILES_SCHEMA = (
    "file_name string, content string, fault string, ingested_at timestamp_ntz"
)
RESCUED = "rescued"


def bronze_table(warehouse: Warehouse, feed: Feed) -> LoadTable:
    """Return the feed's Bronze table. Transactions are stored as whole documents and rejected as whole files."""
    sections = {ROWS: feed.schema, REJECTS: REJECTED_LINES_SCHEMA}
    if feed is TRANSACTIONS:
        sections = {
            ROWS: f"src string, {LINEAGE_SCHEMA}, context string",
            REJECTS: QUARANTINED_FILES_SCHEMA,
            RESCUED: "file_name string, src string, content string",
        }
    return LoadTable(warehouse.spark, warehouse.folder(f"bronze/{feed.name}"), sections)


def imported_sales_table(warehouse: Warehouse) -> LoadTable:
    """Return the Bronze table of transactions imported as flat rows, each retaining its `origin`."""
    schema = f"{TRANSACTIONS.schema}, origin string"
    return LoadTable(
        warehouse.spark, warehouse.folder("bronze/transactions_adopted"), {ROWS: schema}
    )


def route_lines(parsed_lines: DataFrame) -> DataFrame:
    """Route lines with a rejection `reason` to `REJECTS`, keeping their raw text, and all others to `ROWS`."""
    is_rejected = isnotnull("reason")
    columns = {
        SECTION: when(is_rejected, REJECTS).otherwise(ROWS),
        "line_text": when(is_rejected, col("line_text")),
    }
    return parsed_lines.withColumns(columns).withColumnRenamed(
        "landed_at", "ingested_at"
    )


def load_lines(
    files: FileSet,
    parse: Callable[[FileSet], DataFrame],
    table: LoadTable,
    reset: bool = False,
    mode: str = LENIENT,
) -> LoadTable:
    """Load files, using `parse` to accept or reject each line. Every file is marked as loaded, even if empty."""

    def route(new_files: FileSet) -> DataFrame:
        return union_by_name(
            [route_lines(parse(new_files)), union_sections({FILES: new_files.names()})]
        )

    table.load(files, route, reset, mode)
    return table


def load_csv_feed(
    files: FileSet,
    feed: Feed,
    warehouse: Warehouse,
    reset: bool = False,
    mode: str = LENIENT,
) -> LoadTable:
    """Load the CSV files that belong to the feed into its Bronze table."""
    parse = partial(parse_csv, feed=feed, strict=mode == STRICT)
    return load_lines(
        files.ending_in(feed.endings), parse, bronze_table(warehouse, feed), reset, mode
    )


def find_new_csv_files(
    files: FileSet, feeds: Sequence[Feed], warehouse: Warehouse, mode: str
) -> dict[Feed, FileSet]:
    """Return the files not yet loaded in this mode, grouped by feed in a single scan."""
    tables = [bronze_table(warehouse, feed) for feed in feeds]
    if loaded_files := [table.known_files(mode) for table in tables if table.exists()]:
        files = files.without(union_by_name(loaded_files))
    return dict(
        zip(feeds, files.routed({feed.name: feed.endings for feed in feeds}).values())
    )


@scratch_scope()
def load_csv_feeds(
    files: FileSet, warehouse: Warehouse, feeds: Sequence[Feed] = CSV_FEEDS
) -> None:
    """Load the new files of several feeds concurrently."""
    new_files = find_new_csv_files(files, feeds, warehouse, LENIENT)
    run_concurrently(
        warehouse.spark,
        lambda feed: load_csv_feed(new_files[feed], feed, warehouse),
        feeds,
    )


def load_documents(
    files: FileSet, warehouse: Warehouse, reset: bool = False, rescue: bool = True
) -> LoadTable:
    """Load XML files as whole documents, recovering or quarantining those that fail to parse.

    A recovered file is loaded with its envelope stripped, and its original text is kept in the `RESCUED` section.
    A file too large for a single value is split into several documents. With `rescue=False`, each row is one
    unmodified file: malformed files are left for a later load, and an oversized file raises an error.
    """

    def route(new_files: FileSet) -> DataFrame:
        within_limit, oversized = new_files.by_size() if rescue else (new_files, None)
        outcome = col("outcome")
        sections = when(outcome == LOADED, lit([ROWS, FILES]))
        if rescue:
            with_recovered = sections.when(
                outcome == RECOVERED, lit([ROWS, RESCUED, FILES])
            )
            sections = with_recovered.otherwise(lit([REJECTS, FILES]))
        routed = (
            classify_files(within_limit.whole(), rescue)
            .withColumn(SECTION, explode(sections))
            .selectExpr(
                f"if({SECTION} = '{FILES}', NULL, src) AS src",
                f"if({SECTION} IN ('{ROWS}', '{FILES}'), NULL, content) AS content",
                "file_name",
                "landed_at AS ingested_at",
                "CAST(NULL AS string) AS context",
                "fault",
                SECTION,
            )
        )
        if not oversized:
            return routed
        return union_by_name(
            [
                routed,
                union_sections(
                    {ROWS: split_oversized_files(oversized), FILES: oversized.names()}
                ),
            ]
        )

    table = bronze_table(warehouse, TRANSACTIONS)
    table.load(files, route, reset)
    return table


def load_stage(stage_folder: str, warehouse: Warehouse) -> None:
    """Load all new XML and CSV files in the stage into the seven Bronze tables concurrently."""
    load_by_file_kind(
        stage_folder, warehouse, {XML: load_documents, CSV: load_csv_feeds}
    )


def load_by_file_kind(
    stage_folder: str, warehouse: Warehouse, loaders: Mapping[FileKind, Callable]
) -> None:
    """Run the loaders concurrently, passing each the staged files of its kind and the warehouse."""

    @scratch_scope()
    def load(kind: FileKind) -> None:
        loaders[kind](get_staged_files(warehouse.spark, stage_folder, kind), warehouse)

    run_concurrently(warehouse.spark, load, loaders)
