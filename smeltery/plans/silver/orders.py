"""Cleaning rules for orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from smeltery.functions.dates import date_literal, parse_date
from smeltery.operators.dedup import Preference
from smeltery.operators.relational import drop_null_keys, union_by_name
from smeltery.plans.silver.markers import UNKNOWN_DATE
from smeltery.sources.feeds import ORDERS_A, ORDERS_C
from smeltery.sources.raw import FeedReader

SCHEMA = (
    "order_id string, customer_id string, order_date date, order_status string, channel string, "
    "ingested_at timestamp_ntz"
)
CURRENT_ROW = Preference(
    "ingested_at", ("customer_id", "order_date", "order_status", "channel")
)


def stack_orders(raw: FeedReader) -> DataFrame:
    """Union both clients' raw orders. Client C has no channel."""
    return union_by_name([raw(ORDERS_A), raw(ORDERS_C)]).drop("file_name")


def is_control_row() -> Column:
    """Check whether the row is a footer or separator line that was loaded as an order."""
    return col("order_id").startswith("---") | col("order_id").contains("END OF FILE")


def order_date_or_default() -> Column:
    """Parse `order_date`, falling back to the placeholder date if it is missing or malformed."""
    return coalesce(parse_date("order_date"), date_literal(UNKNOWN_DATE))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Drop control rows and rows with a null order id, and parse the order date. Duplicates are kept."""
    return (
        drop_null_keys(orders, "order_id")
        .filter(~is_control_row())
        .withColumn("order_date", order_date_or_default())
    )
