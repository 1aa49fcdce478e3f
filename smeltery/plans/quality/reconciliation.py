"""Reconcile sales against payments and the product catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from smeltery.functions.numbers import is_finite, money_sum
from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.relational import drop_null_keys, union_by_name
from smeltery.operators.temporal import join_as_of_date
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.layer import Silver
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS

# Payment statuses that indicate funds were transferred.
BOOKED_STATUSES = ("Settled", "Refunded")


def reconcile_payments(silver: Silver) -> DataFrame:
    """Return sale and payment totals and a `verdict` per order and currency. Duplicate payments are counted once."""
    sales = silver.table("transactions").filter(
        col("order_id") != TRANSACTION_PLACEHOLDERS["order_id"]
    )
    payments = drop_null_keys(silver.table("payments"), "order_id").filter(
        col("status").isin(*BOOKED_STATUSES)
    )
    entries = union_by_name(
        df.select("order_id", "currency", "amount", lit(df is sales).alias("is_sale"))
        for df in (sales, payments.distinct())
    )
    is_sale = col("is_sale")
    amount = col("amount")
    reconciliation_status = (
        when(col("n_sales") == 0, "no_sale")
        .when(col("n_payments") == 0, "no_payment")
        .when(col("paid") == col("sold"), "matched")
        .when(col("paid") < col("sold"), "underpaid")
        .otherwise("overpaid")
    )
    return (
        entries.groupBy("order_id", "currency")
        .agg(
            count_if(is_sale).alias("n_sales"),
            count_if(~is_sale).alias("n_payments"),
            coalesce(money_sum(when(is_sale, amount)), lit(0)).alias("sold"),
            coalesce(money_sum(when(~is_sale, amount)), lit(0)).alias("paid"),
        )
        .withColumn("verdict", reconciliation_status)
    )


def compare_with_list_prices(silver: Silver) -> DataFrame:
    """Count sales charged below, at or above the list price as of their order date, per product and currency."""
    product_key = ["sku", "currency"]
    priced_products = silver.table("products").filter(is_finite(col("unit_price")))
    daily_prices = keep_first(
        priced_products.withColumn("order_date", col("ingested_at").cast("date")),
        [*product_key, "order_date"],
        Preference("ingested_at", ("unit_price",)).order(),
    ).withColumn("list_price", F.round("unit_price", 2))
    charged_price_counts = (
        silver.table("transactions")
        .filter("unit_price IS NOT NULL")
        .groupBy(*product_key, "order_date", F.round("unit_price", 2).alias("charged"))
        .count()
    )
    charged_price = col("charged")
    list_price = col("list_price")
    conditions = {
        "n_below": charged_price < list_price,
        "n_equal": charged_price == list_price,
        "n_above": charged_price > list_price,
        "n_unlisted": list_price.isNull(),
    }
    return (
        join_as_of_date(
            charged_price_counts, daily_prices, product_key, "order_date", "list_price"
        )
        .groupBy(product_key)
        .agg(
            *[
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each order's sales with its booked payments."""
    return reconcile_payments(get_current_silver(spark, folder))


def catalog_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare charged prices with the list price as of the order date."""
    return compare_with_list_prices(get_current_silver(spark, folder))
