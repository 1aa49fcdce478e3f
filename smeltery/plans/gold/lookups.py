"""Lookups that enrich sales with attributes from the other Silver tables.

None of those tables is unique on its join key. Each is deduplicated to one row per key before the join, which
preserves the sales row count and avoids join fan-out.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from smeltery.functions.text import composite_key
from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.sizing import fits_broadcast
from smeltery.operators.skew import SaltCounts, plan_salt_counts, salted_join
from smeltery.plans.silver import orders, payments, products
from smeltery.plans.silver.layer import Silver


@dataclass(frozen=True)
class Lookup:
    """A Silver lookup table with its join key, source-to-fact column mapping and deduplication order."""

    table: str
    key: str
    attributes: Mapping[str, str]
    preference: Preference

    def choose(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the preferred row per join key, and select the key and attributes."""
        return self._attributes(keep_first(df, [self.key], self.preference.order()))

    def offered_by(self, silver: Silver) -> DataFrame:
        """Like `choose`, but read the table from `silver` and skip deduplication if its keys are already unique."""
        df = silver.table(self.table)
        return (
            self._attributes(df)
            if silver.has_one_row_per_key(self.table)
            else self.choose(df)
        )

    def _attributes(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            self.key,
            *[f"{column} AS {alias}" for column, alias in self.attributes.items()],
        )


CUSTOMER_LOOKUP = Lookup(
    "customers",
    "customer_id",
    {"loyalty_tier": "loyalty_tier", "is_active": "customer_status"},
    Preference("ingested_at", ("full_name", "clean_email", "loyalty_tier")),
)
ORDER_LOOKUP = Lookup(
    "orders",
    "order_id",
    {"order_status": "order_status", "channel": "channel"},
    orders.CURRENT_ROW,
)
PRODUCT_LOOKUP = Lookup(
    "products",
    "sku",
    {"product_name": "product_name", "category": "category"},
    products.CURRENT_ROW,
)
PAYMENT_LOOKUP = Lookup(
    "payments",
    "order_id",
    {"payment_method": "payment_method", "status": "status"},
    payments.FIRST_PAYMENT,
)
ALL_LOOKUPS = (CUSTOMER_LOOKUP, ORDER_LOOKUP, PRODUCT_LOOKUP, PAYMENT_LOOKUP)

_SALE_IDENTITY_COLUMNS = ("transaction_id", "order_id", "customer_id", "sku", "amount")


def enrich(
    sales_df: DataFrame,
    silver: Silver,
    lookups: Sequence[Lookup] = ALL_LOOKUPS,
    per_order: Callable[..., DataFrame] | None = None,
    grain: Sequence[str] = (ORDER_LOOKUP.key,),
) -> DataFrame:
    """Left join the lookup attributes onto clean transactions, leaving nulls where there is no match.

    An attribute replaces any sales column of the same name. Hot keys, such as a walk-in customer or a placeholder,
    are salted across tasks. Skew detection is skipped for lookups that are small enough to broadcast.

    `per_order` first deduplicates each order's sales by `grain`, like the `choose` argument of `salted_join`.
    It shares a shuffle with the joins on `order_id`, unless a `grain` group is skewed and must be deduplicated earlier.
    """
    lookup_dfs = {}
    for lookup in lookups:
        lookup_dfs.setdefault(lookup.key, []).append(lookup.offered_by(silver))
    join_keys = list(lookup_dfs)
    shuffle_keys = [
        key for key in join_keys if not all(map(fits_broadcast, lookup_dfs[key]))
    ]
    salt_counts = dict.fromkeys(join_keys, {}) | (
        silver.hot_keys(shuffle_keys) if shuffle_keys else {}
    )

    def prepare_sales(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        selected_df = per_order(df, within=within) if per_order else df
        return selected_df.drop(
            *[name for lookup in lookups for name in lookup.attributes.values()]
        )

    if (
        per_order
        and ORDER_LOOKUP.key in shuffle_keys
        and not _has_hot_group(sales_df, salt_counts[ORDER_LOOKUP.key], grain)
    ):
        order_dfs = lookup_dfs.pop(ORDER_LOOKUP.key)
        hot_orders = salt_counts[ORDER_LOOKUP.key]
        sales_df = salted_join(
            sales_df,
            *order_dfs,
            key=ORDER_LOOKUP.key,
            how="left",
            splits=hot_orders,
            spread_by=grain,
            choose=prepare_sales,
        )
    else:
        sales_df = prepare_sales(sales_df)
    for key in lookup_dfs:
        sales_df = salted_join(
            sales_df,
            *lookup_dfs[key],
            key=key,
            how="left",
            splits=salt_counts[key],
            spread_by=_SALE_IDENTITY_COLUMNS,
        )
    return sales_df


def _has_hot_group(
    sales_df: DataFrame, hot_orders: SaltCounts, grain: Sequence[str]
) -> bool:
    if not hot_orders:
        return False
    grain_keys_df = sales_df.filter(
        sales_df[ORDER_LOOKUP.key].isin(list(hot_orders))
    ).select(composite_key(*grain).alias("grain"))
    return bool(plan_salt_counts(grain_keys_df, ["grain"])["grain"])
