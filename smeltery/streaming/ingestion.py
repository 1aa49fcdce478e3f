"""Streaming file ingestion. Micro-batch replays are idempotent because the tables track loaded files by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from smeltery.plans.bronze.loading import (
    QUARANTINED_FILES_SCHEMA,
    bronze_table,
    load_csv_feed,
)
from smeltery.sources.feeds import PAYMENTS, Feed
from smeltery.sources.records import RECORD_SCHEMA
from smeltery.sources.stage import CSV, XML, FileSet
from smeltery.sources.xml.documents import (
    select_quarantined_files,
    classify_files,
    select_valid_documents,
    union_oversized_documents,
)
from smeltery.sources.xml.extraction import POSITION_COLUMNS, child_records
from smeltery.storage.load_table import FILES, REJECTS, ROWS, LoadTable, union_sections
from smeltery.storage.scratch import materialize
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.runtime import start_stage_stream


def start_csv_stream(
    stage_folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    feed: Feed = PAYMENTS,
) -> StreamingQuery:
    """Append a CSV feed's files to the same Bronze table that batch loads use."""

    def load_files(files: FileSet) -> None:
        load_csv_feed(files, feed, warehouse)

    return start_stage_stream(
        stage_folder, CSV, load_files, bronze_table(warehouse, feed), interval
    )


def get_flat_table(warehouse: Warehouse) -> LoadTable:
    """Return the sink table for flattened XML rows, which stores quarantined files as rejects."""
    schemas = {
        ROWS: f"file_name string, {RECORD_SCHEMA}, ingested_at timestamp_ntz",
        REJECTS: QUARANTINED_FILES_SCHEMA,
    }
    return LoadTable(
        warehouse.spark, warehouse.folder("silver/xml_flatten_streamed"), schemas
    )


def start_xml_stream(
    stage_folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Parse, recover and flatten XML files into the table returned by `get_flat_table`."""
    table = get_flat_table(warehouse)

    def parse_files(files: FileSet) -> DataFrame:
        regular_files, oversized_files = files.by_size()
        quarantined_content = when(isnull("src"), col("content"))
        classified_df = materialize(
            classify_files(regular_files.whole()).withColumn(
                "content", quarantined_content
            )
        )
        records_df = child_records(
            union_oversized_documents(
                select_valid_documents(classified_df), oversized_files
            )
        ).drop(*POSITION_COLUMNS)
        return union_sections(
            {
                ROWS: records_df,
                REJECTS: select_quarantined_files(classified_df),
                FILES: files.names(),
            }
        )

    return start_stage_stream(
        stage_folder, XML, lambda files: table.load(files, parse_files), table, interval
    )


def stream_ingest(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    interval: str | None = None,
    feed: Feed = PAYMENTS,
) -> DataFrame:
    """Stream a CSV feed's staged files (payments by default) into Bronze exactly once, even across restarts."""
    warehouse = Warehouse(spark, output_root)
    start_csv_stream(folder, warehouse, interval, feed).awaitTermination()
    return bronze_table(warehouse, feed).read_as_loaded()


def stream_xml_flatten(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream staged XML files into flattened rows, quarantining invalid files."""
    warehouse = Warehouse(spark, output_root)
    start_xml_stream(folder, warehouse, interval).awaitTermination()
    return get_flat_table(warehouse).read()
