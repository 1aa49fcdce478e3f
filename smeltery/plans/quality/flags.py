"""Reports on the placeholders and quality flags added to transactions during cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, when

from smeltery.functions.dates import date_literal, month_start
from smeltery.functions.numbers import money_sum
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS, UNKNOWN_DATE
from smeltery.plans.silver.transactions import COLUMNS, has_generated_id


def find_placeholder_rows(sales: DataFrame) -> DataFrame:
    """Return sales that contain a placeholder, with the affected column names comma-separated in `bad_fields`."""
    placeholders = {
        **TRANSACTION_PLACEHOLDERS,
        "order_date": date_literal(UNKNOWN_DATE),
    }
    bad_fields = [
        when(col(column) == placeholders[column], column)
        for column in COLUMNS
        if column in placeholders
    ]
    output_columns = [
        "transaction_id",
        "order_id",
        "order_date",
        "customer_id",
        "sku",
        "amount",
        "currency",
        "ingested_at",
    ]
    return sales.select(
        *output_columns, concat_ws(",", *bad_fields).alias("bad_fields")
    ).filter("bad_fields <> ''")


def summarize_revenue_by_flag(sales: DataFrame) -> DataFrame:
    """Aggregate sale counts and revenue by month, currency, amount flag and whether the ID was generated."""
    return sales.groupBy(
        month_start("order_date").alias("order_month"),
        "currency",
        "amount_quality_status",
        has_generated_id().alias("is_unlinked"),
    ).agg(
        count("*").alias("n_transactions"),
        money_sum(col("amount")).alias("total_amount"),
    )


def rows_needing_correction(spark: SparkSession, folder: str) -> DataFrame:
    """List transactions that contain a placeholder so they can be corrected in the source system."""
    return find_placeholder_rows(
        get_current_silver(spark, folder).table("transactions")
    )


def amount_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much monthly revenue is flagged as missing or non-positive, and how much is unlinked."""
    return summarize_revenue_by_flag(
        get_current_silver(spark, folder).table("transactions")
    )
