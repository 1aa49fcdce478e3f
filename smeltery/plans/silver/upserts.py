"""Incremental upserts that keep the Silver tables current without reprocessing old input."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.text import fingerprint
from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.relational import drop_null_keys
from smeltery.operators.skew import skew_aware_semi_join
from smeltery.plans.bronze.loading import bronze_table, load_csv_feeds, load_documents
from smeltery.plans.silver import customers, orders, payments, products, transactions
from smeltery.plans.silver.flat import sync_from_bronze, refresh_and_read_new_records
from smeltery.plans.silver.layer import DerivedSilver, Silver
from smeltery.sources.feeds import (
    CUSTOMERS_A,
    CUSTOMERS_C,
    ORDERS_A,
    ORDERS_C,
    PAYMENTS,
    PRODUCTS,
    TRANSACTIONS,
    Feed,
)
from smeltery.sources.raw import FeedReader, make_raw_feed_reader
from smeltery.sources.stage import CSV, XML, get_staged_files
from smeltery.sources.xml.extraction import (
    child_records,
    sales_records,
    with_record_origin,
)
from smeltery.storage.keyed_table import KeyedTable, RowFilter
from smeltery.storage.load_table import REMOVED
from smeltery.storage.scratch import materialize, scratch_scope
from smeltery.storage.table import Progress
from smeltery.storage.warehouse import Warehouse

# Deduplication compares raw values, which cleaning discards, so their hash is stored with each cleaned row.
ROW_KEY = "row_key"


def keyed_customers(raw: FeedReader) -> DataFrame:
    """Clean all customer versions and add `ROW_KEY`, without deduplicating."""
    versions = drop_null_keys(customers.stack_customers(raw), "customer_id")
    return customers.standardize_customers(
        versions, fingerprint(*customers.DEDUP_KEY).alias(ROW_KEY)
    )


def keyed_transactions(raw: FeedReader) -> DataFrame:
    """Clean all sales records and add `ROW_KEY`, without deduplicating."""
    return _build_keyed_sales(_prepare_sale_candidates(raw))


def _get_latest_transactions(raw: FeedReader) -> DataFrame:
    return _build_keyed_sales(
        transactions.deduplicate_sales(_prepare_sale_candidates(raw))
    )


def _prepare_sale_candidates(raw: FeedReader) -> DataFrame:
    return transactions.prepare_for_dedup(drop_null_keys(raw(TRANSACTIONS), "trans_id"))


def _build_keyed_sales(prepared_df: DataFrame) -> DataFrame:
    keyed_df = prepared_df.withColumn(
        ROW_KEY, fingerprint(*transactions.sale_dedup_key())
    )
    return transactions.standardize_transactions(keyed_df, ROW_KEY)


@dataclass(frozen=True)
class MergeRule:
    """Merge configuration for one table. `candidates` builds rows from `feeds`, and `preference` picks one per `key`.

    `winners` returns deduplicated candidates for the initial load, which avoids shuffling an incompressible key.
    """

    feeds: tuple[Feed, ...]
    candidates: Callable[[FeedReader], DataFrame]
    schema: str
    key: str
    preference: Preference
    sorted_by: str | None = None
    winners: Callable[[FeedReader], DataFrame] | None = None


def _make_cleaner(name: str) -> Callable[[FeedReader], DataFrame]:
    return lambda raw: DerivedSilver(raw).table(name)


def _get_payments_with_order_id(raw: FeedReader) -> DataFrame:
    return drop_null_keys(payments.clean_payments(raw(PAYMENTS)), "order_id")


MERGE_RULES = {
    "transactions": MergeRule(
        (TRANSACTIONS,),
        keyed_transactions,
        f"{transactions.SCHEMA}, {ROW_KEY} binary",
        ROW_KEY,
        transactions.LATEST_COPY,
        "transaction_id",
        _get_latest_transactions,
    ),
    "customers": MergeRule(
        (CUSTOMERS_A, CUSTOMERS_C),
        keyed_customers,
        f"{customers.SCHEMA}, {ROW_KEY} binary",
        ROW_KEY,
        customers.LATEST_VERSION,
        "customer_id",
    ),
    "orders": MergeRule(
        (ORDERS_A, ORDERS_C),
        _make_cleaner("orders"),
        orders.SCHEMA,
        "order_id",
        orders.CURRENT_ROW,
    ),
    "products": MergeRule(
        (PRODUCTS,),
        _make_cleaner("products"),
        products.SCHEMA,
        "sku",
        products.CURRENT_ROW,
    ),
    "payments": MergeRule(
        (PAYMENTS,),
        _get_payments_with_order_id,
        payments.SCHEMA,
        "order_id",
        payments.FIRST_PAYMENT,
    ),
}


class MergedSilver(Silver):
    """Silver tables stored as keyed tables and maintained by upserts.

    Transactions and customers match a full refresh over all input merged so far. Deactivated customers are
    soft-deleted, so a late-arriving older row cannot reactivate them. Orders, products and payments keep only
    the one row per key that sales join to.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def keyed(self, name: str) -> KeyedTable:
        """Return the underlying keyed table."""
        rule = MERGE_RULES[name]
        folder = self._warehouse.folder(f"silver/{name}_merged")
        return KeyedTable(
            self._warehouse.spark, folder, rule.schema, rule.key, rule.sorted_by
        )

    def start(self, name: str, raw: FeedReader) -> None:
        """Create a table from `raw` if it does not exist."""
        if not self.keyed(name).exists():
            self.merge(name, raw)

    def merge(self, name: str, raw: FeedReader, progress: Progress = ()) -> None:
        """Clean raw rows and atomically merge them into one table."""
        rule, table = MERGE_RULES[name], self.keyed(name)
        if rule.winners and not table.exists():
            table.upsert(rule.winners(raw), progress)
        else:
            table.merge(rule.candidates(raw), rule.preference, progress)

    @scratch_scope()
    def merge_new_loads(
        self, name: str, extract: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Apply the Bronze inserts and deletes made since the last call.

        XML records are read from the flattened table unless `extract` is given to parse the documents. Keys affected
        by a delete are recomputed from the remaining Bronze rows and the table's initial load.
        """
        rule, table = MERGE_RULES[name], self.keyed(name)
        sources = {feed: bronze_table(self._warehouse, feed) for feed in rule.feeds}
        versions = tuple(source.version() for source in sources.values())
        if versions == table.progress():
            return
        processed_versions = dict.fromkeys(sources, 0) | dict(
            zip(sources, table.progress())
        )

        def read_loaded(feed: Feed, after_version: int = 0) -> DataFrame:
            df = sources[feed].read(after=after_version)
            if feed is not TRANSACTIONS:
                return df
            return with_record_origin(
                extract(df)
                if extract
                else refresh_and_read_new_records(self._warehouse, after_version)
            )

        def read_removed(feed: Feed) -> DataFrame:
            df = sources[feed].read(REMOVED, after=processed_versions[feed])
            return (
                with_record_origin((extract or child_records)(df))
                if feed is TRANSACTIONS
                else df
            )

        if table.exists() and any(
            source.has_rows(REMOVED, after=processed_versions[feed])
            for feed, source in sources.items()
        ):
            affected_keys = materialize(
                rule.candidates(read_removed)
                .select(*{rule.key, table.sorted_by})
                .distinct()
            )
            candidates = (
                rule.candidates(read_loaded)
                .selectExpr(*table.columns)
                .unionByName(table.starting_rows())
            )
            matched_df = skew_aware_semi_join(
                candidates, affected_keys, table.sorted_by, spread_by=table.columns
            )
            deduplicated_df = keep_first(
                matched_df, [rule.key], rule.preference.order()
            )
            table.synchronize(
                affected_keys,
                deduplicated_df.join(affected_keys, rule.key, "left_semi"),
            )
        self.merge(
            name, lambda feed: read_loaded(feed, processed_versions[feed]), versions
        )

    def append_new_loads(self, name: str) -> None:
        """Sync the full table from Bronze for reports that need all rows, as the merged table keeps one per key."""
        sync_from_bronze(
            self._warehouse,
            f"silver/{name}",
            MERGE_RULES[name].feeds,
            _make_cleaner(name),
        )

    def as_sql(self, name: str) -> str:
        """Return the SQL query for a catalog view that matches the current result of `table`."""
        table = self.keyed(name)
        columns = ", ".join(column for column in table.columns if column != ROW_KEY)
        query = f"SELECT {columns} FROM ({table.as_sql()})"
        return f"{query} WHERE {customers.IS_ACTIVE}" if name == "customers" else query

    def table(self, name: str, row_filter: RowFilter | None = None) -> DataFrame:
        df = self.keyed(name).read(row_filter).drop(ROW_KEY)
        return df.filter(customers.is_active_customer()) if name == "customers" else df

    def has_one_row_per_key(self, name: str) -> bool:
        return MERGE_RULES[name].key != ROW_KEY

    def _all_copies(self) -> DataFrame:
        return self.keyed("transactions").written_rows()


def silver_customers_upsert(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Upsert newly landed customer files into Silver, initializing the table from the raw tables on the first run."""
    warehouse = Warehouse(spark, output_root)
    silver = MergedSilver(warehouse)
    silver.start("customers", make_raw_feed_reader(spark, folder))
    load_csv_feeds(
        get_staged_files(spark, folder, CSV), warehouse, MERGE_RULES["customers"].feeds
    )
    silver.merge_new_loads("customers")
    return silver.table("customers")


def silver_transactions_upsert(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Upsert newly landed XML sales into Silver, initializing the table from the raw table on the first run."""
    warehouse = Warehouse(spark, output_root)
    silver = MergedSilver(warehouse)
    silver.start("transactions", make_raw_feed_reader(spark, folder))
    load_documents(get_staged_files(spark, folder, XML), warehouse)
    silver.merge_new_loads("transactions", sales_records)
    return silver.table("transactions")
