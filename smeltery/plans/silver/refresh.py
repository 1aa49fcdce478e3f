"""Jobs that build one Silver table from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver.layer import StoredSilver
from smeltery.plans.silver.transactions import clean_keeping_missing_ids
from smeltery.sources.feeds import TRANSACTIONS
from smeltery.storage.warehouse import Warehouse


def silver_customers(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Store both clients' active customers, cleaned, deduplicated and sorted by name."""
    return _refresh_silver_table(spark, folder, output_root, "customers")


def silver_orders(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Store both clients' orders, with control rows removed and dates parsed."""
    return _refresh_silver_table(spark, folder, output_root, "orders")


def silver_products(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Store the active products, with prices converted to absolute values."""
    return _refresh_silver_table(spark, folder, output_root, "products")


def silver_payments(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Store the payments that have a non-null id."""
    return _refresh_silver_table(spark, folder, output_root, "payments")


def silver_transactions(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Store cleaned, deduplicated transactions with data quality flags, sorted by transaction id."""
    return _refresh_silver_table(spark, folder, output_root, "transactions")


def transactions_keep_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the transactions, also keeping sales that have an amount but a null id."""
    return clean_keeping_missing_ids(make_feed_reader(spark, folder)(TRANSACTIONS))


def _refresh_silver_table(
    spark: SparkSession, folder: str, output_root: str | None, name: str
) -> DataFrame:
    return (
        StoredSilver(Warehouse(spark, output_root))
        .refresh(make_feed_reader(spark, folder), [name])
        .table(name)
    )
