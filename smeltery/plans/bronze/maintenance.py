"""Maintenance jobs for Bronze tables with existing data."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.relational import is_header_row
from smeltery.plans.bronze.loading import bronze_table, load_csv_feed
from smeltery.sources.feeds import CUSTOMERS_C, ORDERS_A, Feed
from smeltery.sources.raw import read_raw
from smeltery.sources.stage import CSV, get_staged_files
from smeltery.storage.warehouse import Warehouse


def load_idempotent(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    feed: Feed = ORDERS_A,
) -> DataFrame:
    """Initialize a Bronze table from the feed's raw table, then append only the staged files not yet loaded.

    Files are tracked by name: a loaded file is skipped even if its content changed, so corrections need a new name.
    """
    warehouse = Warehouse(spark, output_root)
    bronze_table(warehouse, feed).adopt(read_raw(spark, folder, feed))
    return load_csv_feed(get_staged_files(spark, folder, CSV), feed, warehouse).read()


def drop_header_rows(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Delete header lines that were loaded as data from client C's Bronze customer table.

    A missing table is initialized from the raw table. Deletes propagate to Silver and Gold on their next refresh
    or merge.
    """
    table = bronze_table(Warehouse(spark, output_root), CUSTOMERS_C)
    if not table.exists():
        table.adopt(read_raw(spark, folder, CUSTOMERS_C))
    table.delete(is_header_row(["customer_id", "customer_name", "email"]))
    return table.read()
