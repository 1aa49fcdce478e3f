"""Sales fact tables at order grain and transaction grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from smeltery.operators.dedup import Preference, keep_first
from smeltery.plans.gold.lookups import enrich
from smeltery.plans.silver import transactions
from smeltery.plans.silver.layer import Silver

SCHEMA = (
    "transaction_id string, order_id string, order_date date, amount double, currency string, customer_name string, "
    "email string, loyalty_tier string, customer_status string, order_status string, channel string, "
    "product_name string, category string, payment_method string, status string, amount_quality_status string, "
    "row_num int"
)
COLUMNS = tuple(column.split()[0] for column in SCHEMA.split(","))
GRAIN = ("order_id", "order_date", "full_name")


def sale_dedup_rank() -> Column:
    """Return the sort key for deduplicating clean transactions by `GRAIN`: smallest id first, then other columns."""
    return struct(
        transactions.comparable_id().alias("id"),
        _same_id_tiebreaker().rank().alias("others"),
    )


def first_sale_per_order(
    sales: DataFrame, *ties: str, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the sale with the smallest `sale_dedup_rank` per `GRAIN`.

    `ties` lists extra tiebreaker columns that take precedence over a generated id. `within` lists additional columns
    that are functionally dependent on the grain and by which the sales are already partitioned.
    """
    return keep_first(
        sales,
        [*GRAIN, *within],
        [transactions.comparable_id(), *_same_id_tiebreaker(*ties).order()],
    )


def to_fact_schema(sales: DataFrame, silver: Silver, *extra: str) -> DataFrame:
    """Enrich clean transactions with all lookup attributes and select the fact `COLUMNS`, followed by `extra`."""
    return _select_fact_columns(enrich(sales, silver), *extra)


def fact_sales(silver: Silver, *extra: str) -> DataFrame:
    """Build the fact with one row per order, date and customer name, dropping additional sales and their revenue."""
    enriched_df = enrich(
        silver.table("transactions"),
        silver,
        per_order=first_sale_per_order,
        grain=GRAIN,
    )
    return _select_fact_columns(enriched_df, *extra)


def build_fact_transactions(silver: Silver, *extra: str) -> DataFrame:
    """Build the fact with one row per transaction and foreign keys to both dimensions, preserving all revenue."""
    key_columns = ("transaction_id", "order_id", "order_date", "customer_id", "sku")
    fact_df = to_fact_schema(
        silver.table("transactions"), silver, "customer_id", "sku", *extra
    )
    return fact_df.select(*key_columns, *fact_df.drop(*key_columns, "row_num").columns)


def _select_fact_columns(enriched_df: DataFrame, *extra: str) -> DataFrame:
    return enriched_df.withColumnRenamed("full_name", "customer_name").select(
        *COLUMNS, *extra
    )


def _same_id_tiebreaker(*ties: str) -> Preference:
    other_columns = tuple(
        column
        for column in transactions.COLUMNS
        if column not in ("transaction_id", *GRAIN)
    )
    return Preference(smallest=(*other_columns, *ties, "transaction_id"))
