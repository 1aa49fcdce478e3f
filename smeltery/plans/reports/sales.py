"""Sales aggregations over the fact table.

The first three functions accept any fact table. The jobs read the fact table stored in their folder. If it is missing
or older than the Silver tables, they compute only the part of it that they need.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    grouping_id,
    lag,
    lit,
    try_subtract,
    try_sum,
    when,
)

from smeltery.functions.dates import date_literal, month_start
from smeltery.functions.numbers import money_sum
from smeltery.plans.gold.facts import first_sale_per_order
from smeltery.plans.gold.incremental import get_latest_fact_table
from smeltery.plans.gold.lookups import (
    CUSTOMER_LOOKUP,
    ORDER_LOOKUP,
    PRODUCT_LOOKUP,
    Lookup,
    enrich,
)
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.layer import TABLE_NAMES
from smeltery.plans.silver.markers import UNKNOWN_DATE
from smeltery.storage.warehouse import Warehouse


def aggregate_sales(sales: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Compute `n_sales` and `total_amount` by the dimensions and currency, including null groups and refunds."""
    return sales.groupBy(*dimensions, "currency").agg(
        count("*").alias("n_sales"), money_sum(col("amount")).alias("total_amount")
    )


def aggregate_sales_with_subtotals(fact: DataFrame, *dimensions: str) -> DataFrame:
    """Cube sales by the dimensions. `subtotal_mask` sets a bit per rolled-up dimension, most significant first.

    Subtotals are computed from the finest-grained totals, so the fact table is scanned and aggregated only once.
    """
    base_totals = aggregate_sales(fact, *dimensions)
    cube = base_totals.cube("currency", *dimensions).agg(
        grouping_id().cast("int").alias("subtotal_mask"),
        F.sum("n_sales").alias("n_sales"),
        try_sum("total_amount").alias("total_amount"),
    )
    is_grouped_by_currency = col("subtotal_mask") < 2 ** len(dimensions)
    return cube.filter(is_grouped_by_currency).select(
        "subtotal_mask", *base_totals.columns
    )


def compute_monthly_trend(fact: DataFrame, dimension: str) -> DataFrame:
    """Compute monthly sales with the month-over-month change and a running total, excluding undated sales."""
    dated_sales = fact.filter(col("order_date") != date_literal(UNKNOWN_DATE))
    monthly_sales = aggregate_sales(
        dated_sales, dimension, month_start("order_date").alias("order_month")
    )
    window = Window.partitionBy(dimension, "currency").orderBy("order_month")
    is_consecutive_month = lag("order_month").over(window) == add_months(
        "order_month", -1
    )
    change = try_subtract("total_amount", lag("total_amount").over(window))
    return monthly_sales.select(
        dimension,
        "currency",
        "order_month",
        "n_sales",
        "total_amount",
        when(is_consecutive_month, change).alias("month_change"),
        try_sum(coalesce("total_amount", lit(0))).over(window).alias("running_amount"),
    )


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales per order channel."""
    return aggregate_sales(_build_fact(spark, folder, ORDER_LOOKUP), "channel")


def sales_by_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales per order status."""
    return aggregate_sales(_build_fact(spark, folder, ORDER_LOOKUP), "order_status")


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales per loyalty tier."""
    return aggregate_sales(_build_fact(spark, folder, CUSTOMER_LOOKUP), "loyalty_tier")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales for every combination of channel, order status and loyalty tier, with all subtotals."""
    return aggregate_sales_with_subtotals(
        _build_fact(spark, folder, ORDER_LOOKUP, CUSTOMER_LOOKUP),
        "channel",
        "order_status",
        "loyalty_tier",
    )


def sales_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly sales per product category, with the month-over-month change and a running total."""
    return compute_monthly_trend(_build_fact(spark, folder, PRODUCT_LOOKUP), "category")


def _build_fact(spark: SparkSession, folder: str, *lookups: Lookup) -> DataFrame:
    silver = get_current_silver(spark, folder)
    if fact := get_latest_fact_table(Warehouse(spark, folder)):
        sources = filter(None, map(silver.stored, TABLE_NAMES))
        if all(source.written_ms() <= fact.written_ms() for source in sources):
            return fact.read()
    return enrich(first_sale_per_order(silver.table("transactions")), silver, lookups)
