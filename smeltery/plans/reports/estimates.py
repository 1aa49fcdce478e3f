"""Approximate reports. Each task summarizes its rows in a fixed-size sketch, and only the sketches are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from smeltery.functions.dates import month_start
from smeltery.operators.relational import drop_null_keys
from smeltery.operators.skew import frequent_values
from smeltery.plans.inputs import read_feed
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.layer import select_lookup_keys
from smeltery.sources.feeds import TRANSACTIONS

# 2**14 HyperLogLog registers give a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTS = (1, 25, 50, 75, 99)
# All sketches for a group are merged in a single task, so cap the number of tasks that build them.
MAX_SKETCHING_TASKS = 8192
# Far enough below 1% that sketch error cannot exclude a key with a 1% share.
HOT_KEY_FRACTION = 0.0075


def estimate_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per month and channel.

    `subtotal_mask` is the grouping ID: 2 if the month is rolled up, plus 1 if the channel is.
    """
    # Hash first so that empty IDs are counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), BUYER_SKETCH_BITS)
    return (
        drop_null_keys(orders, "customer_id")
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy(month_start("order_date").alias("order_month"), "channel")
        .agg(count("*").alias("n_rows"), sketch.alias("buyers"))
        .cube("order_month", "channel")
        .agg(
            grouping_id().cast("int").alias("subtotal_mask"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("subtotal_mask", "order_month", "channel", "n_rows", "approx_buyers")
    )


def estimate_amount_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the amount at each percentile in `PERCENTS`, per currency and payment method."""
    percentiles = percentile_approx(
        "amount", [percent / 100 for percent in PERCENTS], PERCENTILE_ACCURACY
    )
    exploded_percentiles = explode(
        map_from_arrays(lit(list(PERCENTS)), "amounts")
    ).alias("pct", "approx_amount")
    return (
        sales.filter("amount IS NOT NULL")
        .coalesce(MAX_SKETCHING_TASKS)
        .groupBy("currency", "payment_method")
        .agg(count("*").alias("n_amounts"), percentiles.alias("amounts"))
        .select("*", exploded_percentiles)
        .select("currency", "payment_method", "pct", "n_amounts", "approx_amount")
    )


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers with orders per month and channel, with subtotals."""
    return estimate_distinct_buyers(get_current_silver(spark, folder).table("orders"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distribution of sale amounts to help assess negative values and outliers."""
    return estimate_amount_percentiles(
        get_current_silver(spark, folder).table("transactions")
    )


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customer, order and product keys that appear in about 1% or more of the raw transactions."""
    keys = select_lookup_keys(read_feed(spark, folder, TRANSACTIONS))
    return frequent_values(keys, keys.columns).filter(
        col("approx_rows") >= col("total_rows") * HOT_KEY_FRACTION
    )
