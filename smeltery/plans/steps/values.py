"""Steps that apply column-level cleaning rules to raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from smeltery.functions import numbers, text
from smeltery.operators import relational
from smeltery.plans.inputs import make_feed_reader, read_feed
from smeltery.plans.silver import transactions
from smeltery.plans.silver.customers import stack_customers
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS
from smeltery.plans.silver.orders import order_date_or_default, stack_orders
from smeltery.sources.feeds import CUSTOMERS_A, PRODUCTS, TRANSACTIONS
from smeltery.sources.records import parse_numeric_fields


def build_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the first and last names of client A's customers."""
    names_df = read_feed(spark, folder, CUSTOMERS_A).select(
        "customer_id", "first_name", "last_name"
    )
    return names_df.withColumn("full_name", text.full_name("first_name", "last_name"))


def validate_email(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize both clients' valid email addresses and set invalid ones to null."""
    emails_df = stack_customers(make_feed_reader(spark, folder)).select(
        "source_system", "customer_id", "email"
    )
    return emails_df.withColumn("clean_email", text.validated_email("email"))


def repair_email(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse doubled `.` and `@` characters in transaction email addresses."""
    return _read_raw_fields(spark, folder, "email").withColumn(
        "repaired_email", text.repaired_email("email")
    )


def fill_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Trim transaction string columns and replace blank values with placeholders."""
    return relational.fill_blanks(
        _read_raw_fields(spark, folder, *TRANSACTION_PLACEHOLDERS),
        TRANSACTION_PLACEHOLDERS,
    )


def parse_float(spark: SparkSession, folder: str) -> DataFrame:
    """Parse transaction amounts as doubles."""
    return _read_raw_fields(spark, folder, "amount").withColumn(
        "parsed", numbers.parse_number(col("amount"))
    )


def parse_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Parse transaction quantities as signed integers."""
    return _read_raw_fields(spark, folder, "quantity").withColumn(
        "parsed", numbers.parse_integer(col("quantity"))
    )


def force_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Take the absolute value of sale quantities, sale prices and product prices. Amounts keep their sign."""
    sales_df = parse_numeric_fields(
        _read_raw_fields(spark, folder, "sku", "quantity", "unit_price", "amount")
    )
    products_df = read_feed(spark, folder, PRODUCTS).select(
        "sku", F.abs("unit_price").alias("unit_price")
    )
    dfs_by_feed = {TRANSACTIONS: sales_df, PRODUCTS: products_df}
    return relational.union_by_name(
        df.select(lit(feed.name).alias("feed"), "*") for feed, df in dfs_by_feed.items()
    )


def default_missing_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse order dates, using the placeholder date for missing or malformed values."""
    dates_df = stack_orders(make_feed_reader(spark, folder)).select(
        "order_id", "order_date"
    )
    return dates_df.withColumn("parsed", order_date_or_default())


def parse_date_or_default(spark: SparkSession, folder: str) -> DataFrame:
    """Parse transaction dates, using the placeholder date for missing or malformed values."""
    return _read_raw_fields(spark, folder, "order_date").withColumn(
        "parsed", order_date_or_default()
    )


def fill_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw transaction's ID, generating one if it is missing."""
    transactions_df = make_feed_reader(spark, folder)(TRANSACTIONS)
    return transactions_df.select(
        "trans_id", "order_id", transactions.transaction_id().alias("transaction_id")
    )


def flag_amount_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each raw transaction's amount as missing, non-positive or valid."""
    amounts_df = parse_numeric_fields(_read_raw_fields(spark, folder, "amount"))
    return amounts_df.withColumn("amount_quality_status", transactions.amount_quality())


def _read_raw_fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return read_feed(spark, folder, TRANSACTIONS).select("trans_id", *fields)
