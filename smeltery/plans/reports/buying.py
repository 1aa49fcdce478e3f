"""Purchasing behavior reports: cohort retention and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, year

from smeltery.functions.dates import date_literal, month_start
from smeltery.operators.skew import grid_join
from smeltery.plans.gold.line_items import extract_sale_items
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.documents import read_staged_documents
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS, UNKNOWN_DATE
from smeltery.storage.scratch import materialize

# The number of pairs is quadratic in basket size, so the split threshold is much lower than for lookup join keys.
PRODUCTS_PER_SPLIT = 1000


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute buyer counts and retention rates by first-purchase month and months since first purchase.

    Sales with an unknown customer or date are excluded. Each window partition has at most one row per month.
    """
    has_known_customer = col("customer_id") != TRANSACTION_PLACEHOLDERS["customer_id"]
    valid_sales = sales.filter(
        has_known_customer & (col("order_date") != date_literal(UNKNOWN_DATE))
    )
    customer_months = valid_sales.select(
        "customer_id", month_start("order_date").alias("month")
    ).distinct()
    months_since = (
        12 * (year("month") - year("cohort_month"))
        + month("month")
        - month("cohort_month")
    )
    return (
        customer_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("n_buyers"))
        .withColumn(
            "cohort_size", F.max("n_buyers").over(Window.partitionBy("cohort_month"))
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "n_buyers",
            "n_buyers / cohort_size AS retention",
        )
    )


def compute_product_pair_lift(
    items: DataFrame, products_per_split: int = PRODUCTS_PER_SPLIT
) -> DataFrame:
    """Compute basket counts and `lift` for every pair of products that co-occur in a basket."""
    valid_items = items.filter(col("sku") != TRANSACTION_PLACEHOLDERS["sku"])
    basket_items = materialize(
        valid_items.select(col("origin").alias("basket"), "sku").distinct()
    )
    n_baskets = basket_items.select("basket").distinct().count()
    sku_counts = materialize(basket_items.groupBy("sku").count())
    join_sides = [
        basket_items.withColumnRenamed("sku", name) for name in ("sku_a", "sku_b")
    ]
    pairs = grid_join(
        *join_sides, "basket", "sku_a", "sku_b", products_per_split
    ).filter("sku_a < sku_b")
    pair_counts = materialize(
        pairs.groupBy("sku_a", "sku_b").agg(count("*").alias("n_both"))
    )
    lift = (
        col("n_both").cast("double")
        * n_baskets
        / (col("n_a").cast("double") * col("n_b"))
    )
    return (
        pair_counts.join(sku_counts.toDF("sku_a", "n_a"), "sku_a")
        .join(sku_counts.toDF("sku_b", "n_b"), "sku_b")
        .select("sku_a", "sku_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each month's new customers buy again in each later month."""
    return compute_cohort_retention(
        get_current_silver(spark, folder).table("transactions")
    )


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Report the product pairs that appear in the same XML sale, with their lift."""
    return compute_product_pair_lift(
        extract_sale_items(read_staged_documents(spark, folder))
    )
