"""Reports on customer and order change history. The fact table keeps only the latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, lower, trim, try_sum

from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.quantiles import histogram_percentiles
from smeltery.operators.temporal import join_as_of_date, build_validity_periods
from smeltery.plans.gold.facts import first_sale_per_order
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.reports.sales import aggregate_sales
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.customers import stack_customers
from smeltery.storage.scratch import materialize


def aggregate_sales_by_historical_tier(
    sales: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate sales by the buyer's loyalty tier in the raw `customers` as of the order date (null if none yet)."""
    tier_history = customers.filter("loyalty_tier IS NOT NULL").withColumn(
        "order_date", col("ingested_at").cast("date")
    )
    daily_tiers = keep_first(
        tier_history,
        ["customer_id", "order_date"],
        Preference("ingested_at", ("loyalty_tier",)).order(),
    )
    daily_sales = aggregate_sales(sales, "customer_id", "order_date")
    return (
        join_as_of_date(
            daily_sales, daily_tiers, ["customer_id"], "order_date", "loyalty_tier"
        )
        .groupBy("loyalty_tier", "currency")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            try_sum("total_amount").alias("total_amount"),
        )
    )


def summarize_status_transitions(orders: DataFrame) -> DataFrame:
    """Count each order status transition and summarize the days spent in the previous status.

    Statuses are trimmed and lowercased for comparison and output, so case or padding differences are not transitions.
    """
    normalized_orders = orders.withColumn(
        "order_status", lower(trim("order_status"))
    ).filter("order_status <> ''")
    status_per_load = keep_first(
        normalized_orders, ["order_id", "ingested_at"], [asc("order_status")]
    )
    periods = materialize(
        build_validity_periods(
            status_per_load, ["order_id"], "ingested_at", ["order_status"]
        )
    )
    from_statuses = periods.selectExpr(
        "order_id",
        "valid_to AS changed_at",
        "order_status AS from_status",
        "datediff(valid_to, valid_from) AS days",
    )
    to_statuses = periods.selectExpr(
        "order_id", "valid_from AS changed_at", "order_status AS to_status"
    )
    transition_key = ["from_status", "to_status"]
    duration_histogram = (
        from_statuses.join(to_statuses, ["order_id", "changed_at"])
        .groupBy(*transition_key, "days")
        .count()
    )
    summary = histogram_percentiles(
        duration_histogram,
        transition_key,
        "days",
        {"median_days": 50},
        F.max("days").alias("max_days"),
    )
    return summary.withColumnRenamed("n_rows", "n_changes")


def sales_by_segment_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Report fact table sales by the customer's loyalty tier at order time rather than their current tier."""
    sales = first_sale_per_order(
        get_current_silver(spark, folder).table("transactions")
    )
    return aggregate_sales_by_historical_tier(
        sales, stack_customers(make_feed_reader(spark, folder))
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status transitions of resent orders and how long they take."""
    return summarize_status_transitions(
        get_current_silver(spark, folder).table("orders")
    )
