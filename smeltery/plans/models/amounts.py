"""Estimate a sale's amount from its first line item.

The amount is modeled as the item value (quantity times price) times a markup that accounts for additional items,
tax and discounts. The model uses the median markup of similar sales, which minimizes the error on a log scale
and is robust to outliers in dirty feeds.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    when,
)

from smeltery.functions.dates import timestamp_ntz_literal
from smeltery.operators.quantiles import histogram_percentiles
from smeltery.plans.silver.current import get_current_silver
from smeltery.storage.scratch import materialize

# Sales are grouped into bands by item value; each band spans a factor of e.
MIN_SALES_PER_BAND = 30
# Histogram bin width for log markups. Binning keeps the medians exact and deterministic.
MARKUP_STEP = 0.001
# Bound on the log amount that keeps both exp(x) and exp(-x) finite, positive doubles.
MAX_LOG_AMOUNT = 700.0


def train_markups(sales: DataFrame) -> DataFrame:
    """Compute the median `log_markup` per `band` with enough sales, plus the global median under a null band."""
    markup_bin = F.round((log("amount") - _log_item_value()) / MARKUP_STEP)
    band_counts = sales.groupBy(
        _value_band().alias("band"), markup_bin.alias("steps")
    ).count()
    histogram = band_counts.groupingSets(
        [("band", "steps"), ("steps",)], "band", "steps"
    ).agg(F.sum("count").alias("count"))
    medians = histogram_percentiles(histogram, ["band"], "steps", {"median": 50})
    reliable_medians = medians.filter(
        isnull("band") | (col("n_rows") >= MIN_SALES_PER_BAND)
    )
    return reliable_medians.select(
        "band", (col("median") * MARKUP_STEP).alias("log_markup")
    )


def with_estimates(sales: DataFrame, markups: DataFrame) -> DataFrame:
    """Add a finite, positive `estimated_amount` to sales with a positive quantity and price.

    The range of a double allows fewer than 1,600 bands, so the model is always small enough to broadcast.
    """
    global_log_markup = markups.filter("band IS NULL").agg(F.max("log_markup")).scalar()
    log_amount = _log_item_value() + coalesce("log_markup", global_log_markup, lit(0.0))
    clamped_log_amount = greatest(
        least(log_amount, lit(MAX_LOG_AMOUNT)), lit(-MAX_LOG_AMOUNT)
    )
    sales_with_markups = sales.withColumn("band", _value_band()).join(
        broadcast(markups), "band", "left"
    )
    return sales_with_markups.select(
        *sales.columns, exp(clamped_log_amount).alias("estimated_amount")
    )


def estimate_amounts(sales: DataFrame, train_before: str) -> DataFrame:
    """Train on sales ingested before `train_before` and estimate amounts for two sets of rows, labeled by `row_role`.

    `missing` rows have no amount. `test` rows were ingested later and have one, so they serve as a holdout set.
    """
    output_columns = [
        "transaction_id",
        "order_id",
        "sku",
        "quantity",
        "unit_price",
        "currency",
        "amount",
        "ingested_at",
    ]
    priced_sales = materialize(
        sales.filter("quantity > 0 AND unit_price > 0").select(output_columns)
    )
    has_positive_amount = col("amount") > 0
    is_before_cutoff = col("ingested_at") < timestamp_ntz_literal(train_before)
    markups = materialize(
        train_markups(priced_sales.filter(has_positive_amount & is_before_cutoff))
    )
    row_role = when(isnull("amount"), "missing").when(
        has_positive_amount & ~is_before_cutoff, "test"
    )
    return with_estimates(
        priced_sales.withColumn("row_role", row_role).filter("row_role IS NOT NULL"),
        markups,
    )


def estimate_missing_amounts(
    spark: SparkSession, folder: str, train_before: str = "2024-11-01"
) -> DataFrame:
    """Estimate revenue for sales flagged as missing their amount."""
    return estimate_amounts(
        get_current_silver(spark, folder).table("transactions"), train_before
    )


def _log_item_value() -> Column:
    return log("quantity") + log("unit_price")


def _value_band() -> Column:
    return floor(_log_item_value())
