"""Common interface to the Silver tables for downstream layers."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame

from smeltery.operators.relational import fill_blanks, drop_null_keys
from smeltery.operators.sizing import fits_broadcast, is_parsed_on_demand
from smeltery.operators.skew import SaltCounts, plan_salt_counts
from smeltery.plans.silver.customers import clean_customers, stack_customers
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS
from smeltery.plans.silver.orders import clean_orders, stack_orders
from smeltery.plans.silver.payments import clean_payments
from smeltery.plans.silver.products import clean_products
from smeltery.plans.silver.transactions import (
    clean_transactions,
    prepare_for_dedup,
    deduplicate_sales,
    standardize_transactions,
)
from smeltery.session import run_concurrently
from smeltery.sources.feeds import PAYMENTS, PRODUCTS, TRANSACTIONS
from smeltery.sources.raw import FeedReader
from smeltery.storage.parquet import sort_across_files, range_partition
from smeltery.storage.warehouse import Warehouse

_CLEANERS = {
    "transactions": lambda raw: clean_transactions(raw(TRANSACTIONS)),
    "customers": lambda raw: clean_customers(stack_customers(raw)),
    "orders": lambda raw: clean_orders(stack_orders(raw)),
    "products": lambda raw: clean_products(raw(PRODUCTS)),
    "payments": lambda raw: clean_payments(raw(PAYMENTS)),
}
TABLE_NAMES = tuple(_CLEANERS)
LOOKUP_KEYS = ("customer_id", "order_id", "sku")

# The first column is the guaranteed sort key. The others let Spark split a hot key across tasks.
_SORT_COLUMNS_BY_TABLE = {
    "transactions": (
        "transaction_id",
        "ingested_at",
        "order_id",
        "customer_id",
        "sku",
        "amount",
    ),
    "customers": ("full_name", "customer_id", "clean_email", "ingested_at"),
}


def select_lookup_keys(transactions: DataFrame) -> DataFrame:
    """Select the join keys from raw or cleaned transactions, filling blanks with placeholders."""
    return fill_blanks(
        transactions.select(*LOOKUP_KEYS),
        {key: TRANSACTION_PLACEHOLDERS[key] for key in LOOKUP_KEYS},
    )


class Silver(ABC):
    """Base class for accessing the five cleaned tables, whether stored or computed."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the table `name`, which must be one of `TABLE_NAMES`."""

    def has_one_row_per_key(self, name: str) -> bool:
        """Return whether the table holds only the rows that sales join to, so lookups can skip deduplication."""
        return False

    def hot_keys(self, keys: Sequence[str]) -> dict[str, SaltCounts]:
        """Return salt counts for the transaction key values that are too frequent to join in a single task."""
        return plan_salt_counts(select_lookup_keys(self._all_copies()), keys)

    def _all_copies(self) -> DataFrame:
        """Return the transactions from the cheapest source to read, which may include duplicates."""
        return self.table("transactions")


class DerivedSilver(Silver):
    """Silver tables computed on demand from raw data."""

    def __init__(self, raw: FeedReader):
        self._raw = raw

    def table(self, name: str) -> DataFrame:
        return _CLEANERS[name](self._raw)

    def _all_copies(self) -> DataFrame:
        return self._raw(TRANSACTIONS)


class StoredSilver(Silver):
    """Silver tables stored in a warehouse and maintained by full refresh."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        return self._warehouse.table(f"silver/{name}").read()

    def refresh(
        self, raw: FeedReader, names: Sequence[str] = TABLE_NAMES, **cleaned: DataFrame
    ) -> "StoredSilver":
        """Overwrite the named tables concurrently, building each from `raw` unless it is provided in `cleaned`."""

        def refresh_table(name: str) -> None:
            if name == "transactions" and name not in cleaned:
                output_df = _clean_and_sort_transactions(raw(TRANSACTIONS))
            else:
                df = cleaned[name] if name in cleaned else _CLEANERS[name](raw)
                output_df = (
                    sort_across_files(df, *_SORT_COLUMNS_BY_TABLE[name])
                    if name in _SORT_COLUMNS_BY_TABLE
                    else df
                )
            self._warehouse.store(f"silver/{name}", output_df)

        run_concurrently(self._warehouse.spark, refresh_table, names)
        return self


def _clean_and_sort_transactions(records: DataFrame) -> DataFrame:
    """Clean and sort transactions for storage. Duplicates share an id, so one shuffle covers both dedup and sort.

    Deduplication gets a separate shuffle if there are hot ids, or if the input is not worth scanning for skew first.
    """
    sort_columns = _SORT_COLUMNS_BY_TABLE["transactions"]
    prepared_df = prepare_for_dedup(drop_null_keys(records, "trans_id"))
    if (
        fits_broadcast(records)
        or is_parsed_on_demand(records)
        or plan_salt_counts(prepared_df, sort_columns[:1])[sort_columns[0]]
    ):
        return sort_across_files(clean_transactions(records), *sort_columns)
    return standardize_transactions(
        deduplicate_sales(range_partition(prepared_df, sort_columns[0]))
    ).sortWithinPartitions(*sort_columns)
