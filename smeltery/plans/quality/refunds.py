"""Classify negative amounts, which cleaning flags without determining their cause."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, nullif

from smeltery.functions.numbers import to_money
from smeltery.functions.text import composite_key
from smeltery.operators.relational import union_by_name
from smeltery.operators.skew import skew_aware_join
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.layer import Silver
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS
from smeltery.storage.scratch import materialize


def classify_negative_amounts(silver: Silver) -> DataFrame:
    """Return negative sales with an `explanation`, found by matching on order, currency and absolute amount.

    In priority order: `refunded` for a matching refund, `reverses_sale` for a matching positive sale, `sign_error`
    for a matching settled payment with no such sale, and otherwise `unexplained`.
    """
    output_columns = [
        "transaction_id",
        "order_id",
        "order_date",
        "customer_id",
        "currency",
        "amount",
    ]
    sales = materialize(
        silver.table("transactions").filter("amount <> 0").select(*output_columns)
    )
    payments = silver.table("payments")
    sources = {
        "refunded": payments.filter("status = 'Refunded'"),
        "reverses_sale": sales.filter("amount > 0"),
        "sign_error": payments.filter("status = 'Settled' AND amount > 0"),
    }
    explanations = (
        union_by_name(
            df.select(_order_amount_key(), lit(rank).alias("rank"))
            for rank, df in enumerate(sources.values())
        )
        .groupBy("sum_on_order")
        .agg(get(lit(list(sources)), F.min("rank")).alias("explanation"))
    )
    # Like null, an empty join key matches nothing, but it can be split across tasks if it becomes a hot key.
    negative_sales = (
        sales.filter("amount < 0")
        .select("*", _order_amount_key())
        .fillna({"sum_on_order": ""})
    )
    classified_sales = skew_aware_join(
        negative_sales,
        explanations,
        "sum_on_order",
        "left",
        spread_by=["transaction_id"],
    )
    return classified_sales.select(
        *output_columns,
        coalesce("explanation", lit("unexplained")).alias("explanation")
    )


def negative_amount_review(spark: SparkSession, folder: str) -> DataFrame:
    """Distinguish refunds from data entry errors among negative sales."""
    return classify_negative_amounts(get_current_silver(spark, folder))


def _order_amount_key() -> Column:
    """Build a composite join key from order ID, currency and absolute amount to the cent; null if any is unknown."""
    order_id = nullif("order_id", lit(TRANSACTION_PLACEHOLDERS["order_id"]))
    return composite_key(order_id, "currency", F.abs(to_money(col("amount")))).alias(
        "sum_on_order"
    )
