"""Sales per product and per customer, across all transactions.

Both reports aggregate before joining, which eliminates the skew caused by best sellers and walk-in customers.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
    row_number,
)

from smeltery.functions.dates import date_literal
from smeltery.functions.numbers import money_sum
from smeltery.plans.gold.lookups import CUSTOMER_LOOKUP, PRODUCT_LOOKUP
from smeltery.plans.reports.sales import aggregate_sales
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.layer import Silver
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS, UNKNOWN_DATE


def rank_best_sellers(silver: Silver, top: int) -> DataFrame:
    """Return the `top` catalog products by revenue per category and currency, breaking ties by SKU."""
    product_sales = aggregate_sales(
        silver.table("transactions").filter("amount IS NOT NULL"), "sku"
    )
    rank_window = Window.partitionBy("category", "currency").orderBy(
        desc("total_amount"), "sku"
    )
    return (
        product_sales.join(PRODUCT_LOOKUP.offered_by(silver), "sku")
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top)
        .select(
            "category",
            "currency",
            "sales_rank",
            "sku",
            "product_name",
            "n_sales",
            "total_amount",
        )
    )


def summarize_customers(silver: Silver) -> DataFrame:
    """Aggregate purchases per customer and currency. Order, product and date metrics ignore placeholder values."""
    known_date = nullif("order_date", date_literal(UNKNOWN_DATE))
    measures = {
        "n_sales": count("*"),
        "n_orders": count_distinct(_null_if_placeholder("order_id")),
        "n_products": count_distinct(_null_if_placeholder("sku")),
        "first_order_date": F.min(known_date),
        "last_order_date": F.max(known_date),
        "total_amount": money_sum(col("amount")),
    }
    return (
        silver.table("transactions")
        .groupBy("customer_id", "currency")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(CUSTOMER_LOOKUP.offered_by(silver), "customer_id", "left")
        .select("customer_id", "currency", "loyalty_tier", *measures)
    )


def top_products_by_category(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Find the best-selling products in each category (ten by default)."""
    return rank_best_sellers(get_current_silver(spark, folder), top)


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each customer's tier, order and product counts, first and last purchase dates, and total spend."""
    return summarize_customers(get_current_silver(spark, folder))


def _null_if_placeholder(column: str) -> Column:
    return nullif(column, lit(TRANSACTION_PLACEHOLDERS[column]))
