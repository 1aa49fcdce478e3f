"""Reconcile row counts and revenue between layers, accounting for everything that is dropped."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    try_multiply,
    try_sum,
    when,
)

from smeltery.functions.numbers import MONEY, to_money
from smeltery.operators.relational import union_by_name
from smeltery.plans.gold.facts import GRAIN, sale_dedup_rank
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver import customers, transactions
from smeltery.plans.silver.orders import is_control_row, stack_orders
from smeltery.plans.silver.products import is_active_product
from smeltery.sources.feeds import PAYMENTS, PRODUCTS, TRANSACTIONS
from smeltery.sources.raw import FeedReader


def summarize_row_attrition(feed_reader: FeedReader) -> DataFrame:
    """For each Silver table, count the raw rows kept and the rows dropped by each rule."""
    kept_outcome = lit("kept")
    customer_groups = (
        customers.stack_customers(feed_reader)
        .groupBy(*customers.DEDUP_KEY)
        .agg(
            count("*").alias("count"),
            F.min(customers.LATEST_VERSION.rank())["is_active"].alias("is_active"),
        )
    )
    has_id = when(isnotnull("trans_id"), True).alias("has_id")
    sale_groups = (
        transactions.prepare_for_dedup(feed_reader(TRANSACTIONS))
        .groupBy(has_id, *transactions.sale_dedup_key())
        .count()
    )
    outcomes = {
        "silver_customers": _classify_outcomes(
            customer_groups,
            "customer_id",
            when(customers.is_active_customer(), kept_outcome).otherwise("inactive"),
        ),
        "silver_orders": _classify_outcomes(
            stack_orders(feed_reader),
            "order_id",
            when(is_control_row(), "control_row").otherwise(kept_outcome),
        ),
        "silver_products": _classify_outcomes(
            feed_reader(PRODUCTS),
            "sku",
            when(is_active_product(), kept_outcome).otherwise("inactive"),
        ),
        "silver_payments": _classify_outcomes(
            feed_reader(PAYMENTS), "payment_id", kept_outcome
        ),
        "silver_transactions": _classify_outcomes(sale_groups, "has_id", kept_outcome),
    }
    return (
        union_by_name(
            df.withColumn("table_name", lit(name)) for name, df in outcomes.items()
        )
        .groupBy("table_name", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 0")
    )


def summarize_revenue_attrition(records: DataFrame) -> DataFrame:
    """Summarize, per currency, the rows and revenue that reach the fact table and those dropped at each step.

    Records are scanned once and aggregated by sale, then by fact table grain and currency.
    """
    sales = transactions.clean_with_duplicate_counts(records).withColumn(
        "money", to_money(col("amount"))
    )
    has_id = isnotnull("transaction_id")
    n_copies = col("n_copies")
    grain_totals = sales.groupBy(*GRAIN, "currency").agg(
        _sum_weighted_measures(when(~has_id, n_copies)).alias("null_id"),
        _sum_weighted_measures(when(has_id, n_copies - 1)).alias("duplicate"),
        _sum_weighted_measures(when(has_id, lit(1).cast("bigint"))).alias("same_order"),
        F.min(when(has_id, struct(sale_dedup_rank().alias("rank"), "money"))).alias(
            "best"
        ),
    )
    # Every sale with an ID was counted under `same_order`, so move the one kept in the fact table to `in_fact`.
    is_top_ranked = col("best") == F.min("best").over(Window.partitionBy(*GRAIN))
    amount = col("best.money")
    row_count = lit(1).cast("bigint")
    amount_count = amount.isNotNull().cast("bigint")
    outcome_measures = [
        *(
            (outcome, col(outcome))
            for outcome in ("null_id", "duplicate", "same_order")
        ),
        (
            "same_order",
            when(col("wins"), _measures_struct(-row_count, -amount_count, -amount)),
        ),
        (
            "in_fact",
            when(col("wins"), _measures_struct(row_count, amount_count, amount)),
        ),
    ]
    outcome_structs = [
        struct(lit(name).alias("outcome"), measures.alias("sums"))
        for name, measures in outcome_measures
    ]
    return (
        grain_totals.withColumn("wins", is_top_ranked)
        .select("currency", inline(array(*outcome_structs)))
        .groupBy("currency", "outcome")
        .agg(
            F.sum("sums.n_rows").alias("n_rows"),
            when(F.sum("sums.n_amounts") > 0, try_sum("sums.total")).alias(
                "total_amount"
            ),
        )
        .filter("n_rows > 0")
    )


def silver_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows by outcome: kept in Silver, or dropped by a specific rule."""
    return summarize_row_attrition(make_feed_reader(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile revenue per currency between the raw transactions and the sales fact table."""
    return summarize_revenue_attrition(make_feed_reader(spark, folder)(TRANSACTIONS))


def _classify_outcomes(df: DataFrame, key: str, outcome: Column) -> DataFrame:
    """Return `outcome` and `n_rows` for rows, or for groups with a `count`, where all but one row are duplicates."""
    with_null_key_check = when(isnull(key), "null_key").otherwise
    if "count" not in df.columns:
        return df.select(
            with_null_key_check(outcome).alias("outcome"), lit(1).alias("n_rows")
        )
    first_row_exprs = [with_null_key_check(outcome), lit(1).cast("bigint")]
    duplicate_exprs = [with_null_key_check("duplicate"), col("count") - 1]
    return df.select(
        stack(lit(2), *first_row_exprs, *duplicate_exprs).alias("outcome", "n_rows")
    )


def _sum_weighted_measures(weight: Column) -> Column:
    """Aggregate a group of sales into a `_measures_struct`, counting each sale `weight` times."""
    amount = col("money")
    total = try_sum(try_multiply(amount, weight).try_cast(MONEY))
    return _measures_struct(
        F.sum(weight), F.sum(when(amount.isNotNull(), weight)), total
    )


def _measures_struct(n_rows: Column, n_amounts: Column, total: Column) -> Column:
    return struct(
        n_rows.alias("n_rows"), n_amounts.alias("n_amounts"), total.alias("total")
    )
