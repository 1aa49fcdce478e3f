"""Steps that read, append to, overwrite and reload tables."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.relational import conform_to_schema
from smeltery.plans.bronze.loading import bronze_table, load_csv_feed
from smeltery.plans.silver.payments import clean_payments
from smeltery.sources.feeds import (
    ORDERS_A,
    ORDERS_C,
    PAYMENTS,
    PRODUCTS,
    TRANSACTIONS,
    Feed,
)
from smeltery.sources.raw import read_raw
from smeltery.sources.stage import CSV, get_staged_files
from smeltery.storage.table import Table
from smeltery.storage.warehouse import Warehouse


def scan_table(
    spark: SparkSession, folder: str, feed: Feed = TRANSACTIONS
) -> DataFrame:
    """Read a feed's raw table with its declared schema."""
    return read_raw(spark, folder, feed)


def append_table(
    spark: SparkSession, folder: str, default_channel: str | None = None
) -> DataFrame:
    """Append both clients' raw orders to a new table, using `default_channel` for client C's missing channel."""
    table = Table(spark, Warehouse(spark).folder("bronze/orders"), ORDERS_A.schema)
    for feed in (ORDERS_A, ORDERS_C):
        table.append(
            conform_to_schema(
                read_raw(spark, folder, feed), table.schema, channel=default_channel
            )
        )
    return table.read()


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw payments, then overwrite the table and its schema with the result of a query on itself."""
    warehouse = Warehouse(spark)
    stored_df = warehouse.store("silver/payments", read_raw(spark, folder, PAYMENTS))
    return warehouse.store("silver/payments", clean_payments(stored_df))


def reset_and_reload(
    spark: SparkSession, folder: str, feed: Feed = PRODUCTS
) -> DataFrame:
    """Seed a Bronze table with raw rows, then discard its rows and load history and reload it from staged files."""
    warehouse = Warehouse(spark)
    bronze_table(warehouse, feed).adopt(read_raw(spark, folder, feed))
    return load_csv_feed(
        get_staged_files(spark, folder, CSV), feed, warehouse, reset=True
    ).read()
