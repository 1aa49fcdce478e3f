"""Jobs that load staged files into the Bronze tables, one feed at a time or all at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from smeltery.operators.relational import union_by_name
from smeltery.plans.bronze.loading import (
    RESCUED,
    bronze_table,
    load_csv_feed,
    load_documents,
    load_stage,
)
from smeltery.sources import feeds
from smeltery.sources.stage import CSV, XML, get_staged_files
from smeltery.sources.xml.documents import QUARANTINED, RECOVERED
from smeltery.storage.load_table import FILES, REJECTS, ROWS
from smeltery.storage.warehouse import Warehouse


def bronze_transactions(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Reload the well-formed XML files, one row per file. Malformed files are skipped without failing the load."""
    files = get_staged_files(spark, folder, XML)
    table = load_documents(
        files, Warehouse(spark, output_root), reset=True, rescue=False
    )
    return table.read_as_loaded().drop("context")


def bronze_xml_rescue(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Append the XML files not yet in Bronze, and list those that were recovered or quarantined.

    When run after `bronze_transactions`, this processes only the files that job failed to load.
    """
    table = load_documents(
        get_staged_files(spark, folder, XML), Warehouse(spark, output_root)
    )
    recovered = table.read(RESCUED).withColumn("outcome", lit(RECOVERED))
    quarantined = table.read(REJECTS).withColumn("outcome", lit(QUARANTINED))
    return union_by_name([recovered, quarantined]).select(
        "file_name", "outcome", "src", "content"
    )


def bronze_customers_a(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Append client A's new customer files to their Bronze table."""
    return _load_feed(spark, folder, feeds.CUSTOMERS_A, output_root)


def bronze_customers_c(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Append client C's new customer files to their Bronze table."""
    return _load_feed(spark, folder, feeds.CUSTOMERS_C, output_root)


def bronze_orders_a(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Reload client A's order files into their Bronze table."""
    return _load_feed(spark, folder, feeds.ORDERS_A, output_root)


def bronze_orders_c(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Reload client C's order files into their Bronze table."""
    return _load_feed(spark, folder, feeds.ORDERS_C, output_root)


def bronze_products(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Reload the product files into their Bronze table, parsing the price as a number."""
    return _load_feed(spark, folder, feeds.PRODUCTS, output_root)


def bronze_payments(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Reload the payment files into their Bronze table, parsing the amount as a number."""
    return _load_feed(spark, folder, feeds.PAYMENTS, output_root)


def bronze_load_all(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Load the whole stage into the seven Bronze tables and return row counts per file."""
    warehouse = Warehouse(spark, output_root)
    load_stage(folder, warehouse)
    return build_load_report(warehouse)


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Count the loaded and rejected rows stored in the Bronze tables for each source file."""
    increments_by_section = {ROWS: (1, 0), REJECTS: (0, 1), FILES: (0, 0)}
    entries = union_by_name(
        bronze_table(warehouse, feed)
        .read(section)
        .selectExpr(
            f"'{feed.name}' AS feed",
            "file_name",
            f"{loaded} AS loaded",
            f"{rejected} AS rejected",
        )
        for feed in feeds.ALL_FEEDS
        for section, (loaded, rejected) in increments_by_section.items()
    )
    return entries.groupBy("feed", "file_name").agg(
        F.sum("loaded").alias("rows_loaded"), F.sum("rejected").alias("rows_rejected")
    )


def _load_feed(
    spark: SparkSession, folder: str, feed: feeds.Feed, output_root: str | None
) -> DataFrame:
    files = get_staged_files(spark, folder, CSV)
    return load_csv_feed(
        files, feed, Warehouse(spark, output_root), reset=feed.reloaded
    ).read_as_loaded()
