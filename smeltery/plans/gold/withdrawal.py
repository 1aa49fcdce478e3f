"""Roll back bad loads by withdrawing their files from a warehouse.

A withdrawal is first recorded in an audit table in a single write. Later steps apply only the recorded work that is
still pending, so any run resumes an interrupted one, and repeating a withdrawal writes nothing.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, trunc

from smeltery.functions.dates import date_literal
from smeltery.functions.text import fingerprint
from smeltery.operators.membership import bloom_filter_predicate
from smeltery.operators.relational import any_of, literal_rows, union_by_name
from smeltery.plans.bronze.loading import imported_sales_table, bronze_table
from smeltery.plans.bronze.other_formats import DIALECT_CUSTOMERS, get_json_table
from smeltery.plans.gold.all_formats import refresh_all_formats
from smeltery.plans.gold.facts import fact_sales, build_fact_transactions
from smeltery.plans.gold.incremental import FACT_GRAIN, IncrementalFact, label_changes
from smeltery.plans.gold.refresh import STAR_SCHEMA, refresh_star_schema
from smeltery.plans.inputs import make_feed_reader, read_feed
from smeltery.plans.silver.current import CurrentSilver
from smeltery.plans.silver.layer import Silver
from smeltery.plans.silver.transactions import prepare_for_dedup
from smeltery.session import run_concurrently
from smeltery.sources.feeds import (
    ALL_FEEDS,
    CUSTOMERS_A,
    CUSTOMERS_C,
    ORDERS_A,
    ORDERS_C,
    PAYMENTS,
    PRODUCTS,
    TRANSACTIONS,
    Feed,
)
from smeltery.sources.raw import read_raw, with_stored_origin
from smeltery.sources.xml.extraction import extract_child_fields, with_record_origin
from smeltery.storage.load_table import REMOVED, LoadTable
from smeltery.storage.scratch import materialize, scratch_scope
from smeltery.storage.table import Progress, Table
from smeltery.storage.warehouse import Warehouse

WITHDRAWN_FILES_SCHEMA = "feed string, file_name string"

_DIGEST_BYTES = 16


@scratch_scope()
def withdraw_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Delete the rows of `files` (`feed`, `file_name`) from Bronze, and propagate that to Silver and the star schema.

    Records that those rows had superseded or deactivated are restored, and later appends skip the withdrawn files.
    """
    audit_table = Table(
        warehouse.spark,
        warehouse.folder("audit/withdrawn_files"),
        WITHDRAWN_FILES_SCHEMA,
    )
    new_files_df = materialize(
        files.select("feed", "file_name").subtract(audit_table.read())
    )
    if not new_files_df.isEmpty():
        audit_table.append(new_files_df)
    if not audit_table.exists():
        return

    def withdraw_from_feed(feed: Feed) -> None:
        for table in filter(LoadTable.exists, _get_feed_tables(warehouse, feed)):
            table.withdraw(audit_table.read().filter(col("feed") == feed.name))

    fact_was_current = _fact_is_current(warehouse)
    run_concurrently(warehouse.spark, withdraw_from_feed, ALL_FEEDS)
    _sync_star_schemas(warehouse, (audit_table.version(),), fact_was_current)


def withdraw_loads(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    names: Sequence[str] | None = None,
    month: str = "2024-10",
) -> DataFrame:
    """Withdraw the files in `names` (by default, those ingested in `month`) and label the changes to the sales fact.

    `change_kind` is deleted, inserted, updated or unchanged. A warehouse without a fact is first bootstrapped from
    the raw tables in `folder`.
    """
    warehouse = Warehouse(spark, output_root)
    incremental_fact = IncrementalFact(warehouse)
    fact = (
        incremental_fact
        if incremental_fact.table.exists()
        else warehouse.table("gold/fact_sales")
    )
    if fact is not incremental_fact and not all(
        warehouse.table(f"gold/{name}").exists() for name in STAR_SCHEMA
    ):
        _bootstrap_from_raw_tables(folder, warehouse)
    before_df = fact.read()

    if names is None:
        in_month = trunc(col("ingested_at").cast("date"), "month") == date_literal(
            f"{month}-01"
        )
        feed_dfs = (
            read_feed(spark, folder, feed).withColumn("feed", lit(feed.name))
            for feed in ALL_FEEDS
        )
        files = union_by_name(
            df.filter(in_month).select("feed", "file_name") for df in feed_dfs
        )
    else:
        files = literal_rows(
            spark,
            [(feed.name, name) for feed in ALL_FEEDS for name in names],
            WITHDRAWN_FILES_SCHEMA,
        )
    withdraw_files(warehouse, files)

    after_df = fact.read()
    is_affected = bloom_filter_predicate(
        materialize(_find_changed_orders(before_df, after_df)), "order_id"
    )
    deleted_df = before_df.filter(is_affected).join(
        after_df.filter(is_affected), list(FACT_GRAIN), "left_anti"
    )
    return union_by_name(
        [
            label_changes(before_df, after_df, is_affected),
            deleted_df.withColumn("change_kind", lit("deleted")),
        ]
    )


def _find_changed_orders(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the `order_id` of each row found in only one snapshot, shuffling row hashes instead of full rows."""
    digest = substring(fingerprint(*before_df.columns), 1, _DIGEST_BYTES).alias(
        "digest"
    )
    digests_df = (
        union_by_name([before_df, after_df])
        .select("order_id", digest)
        .repartition("digest")
    )
    return (
        digests_df.groupBy("order_id", "digest")
        .count()
        .filter("count = 1")
        .select("order_id")
    )


def _get_feed_tables(warehouse: Warehouse, feed: Feed) -> list[LoadTable]:
    extra_tables = {
        TRANSACTIONS: [imported_sales_table(warehouse), get_json_table(warehouse)],
        CUSTOMERS_C: [bronze_table(warehouse, DIALECT_CUSTOMERS)],
    }
    return [bronze_table(warehouse, feed), *extra_tables.get(feed, [])]


def _bootstrap_from_raw_tables(folder: str, warehouse: Warehouse) -> None:
    def import_feed(feed: Feed) -> None:
        raw_df = read_raw(warehouse.spark, folder, feed)
        if feed is TRANSACTIONS:
            imported_sales_table(warehouse).adopt(with_stored_origin(raw_df))
        else:
            bronze_table(warehouse, feed).adopt(raw_df)

    run_concurrently(warehouse.spark, import_feed, ALL_FEEDS)
    refresh_star_schema(
        make_feed_reader(warehouse.spark, warehouse.root),
        warehouse,
        progress=_build_provenance(warehouse, (0,)),
    )


def _get_bronze_versions(warehouse: Warehouse) -> Progress:
    """Return a version per feed that increases with each write to the Bronze tables Silver reads, or 0 if none exist."""
    imported_versions = {TRANSACTIONS: imported_sales_table(warehouse).version()}
    return tuple(
        bronze_table(warehouse, feed).version() + imported_versions.get(feed, 0)
        for feed in ALL_FEEDS
    )


def _build_provenance(warehouse: Warehouse, audit_version: Progress) -> Progress:
    """Return the source versions to record with the next write of the fact.

    That write's own version is included, because writes by other jobs inherit this metadata.
    """
    return (
        *audit_version,
        warehouse.table("gold/fact_sales").version() + 1,
        *_get_bronze_versions(warehouse),
    )


def _fact_is_current(warehouse: Warehouse) -> bool:
    """Return whether the stored fact is known to have been built from the current Bronze versions."""
    fact_table = warehouse.table("gold/fact_sales")
    bronze_versions = _get_bronze_versions(warehouse)
    return all(bronze_versions) and fact_table.progress()[1:] == (
        fact_table.version(),
        *bronze_versions,
    )


def _build_corrected_fact(warehouse: Warehouse, silver: Silver) -> DataFrame:
    """Build `fact_sales` from the refreshed Silver, reusing stored rows for orders unaffected by the removed rows."""

    def read_removed_keys(key: str, *feeds: Feed) -> DataFrame:
        return union_by_name(
            bronze_table(warehouse, feed).read(REMOVED).select(key) for feed in feeds
        )

    documents_table = bronze_table(warehouse, TRANSACTIONS)
    removed_dfs = [imported_sales_table(warehouse).read(REMOVED)]
    if documents_table.has_rows(REMOVED):
        removed_dfs.append(
            with_record_origin(extract_child_fields(documents_table.read(REMOVED)))
        )
    removed_sales_df = materialize(
        prepare_for_dedup(union_by_name(removed_dfs)).select(
            "transaction_id", "order_id"
        )
    )
    removed_keys = {
        # A restored version of a sale has the same transaction id, but may belong to a different order.
        "transaction_id": removed_sales_df,
        "customer_id": read_removed_keys("customer_id", CUSTOMERS_A, CUSTOMERS_C),
        "sku": read_removed_keys("sku", PRODUCTS),
    }
    referencing_df = silver.table("transactions").filter(
        any_of(bloom_filter_predicate(df, key) for key, df in removed_keys.items())
    )
    affected_dfs = [
        removed_sales_df,
        referencing_df,
        read_removed_keys("order_id", ORDERS_A, ORDERS_C, PAYMENTS),
    ]
    is_stale = bloom_filter_predicate(
        materialize(
            union_by_name(df.select("order_id") for df in affected_dfs).distinct()
        ),
        "order_id",
    )
    return union_by_name(
        [
            warehouse.table("gold/fact_sales").read().filter(~is_stale),
            fact_sales(_OrderFilteredSilver(silver, is_stale)),
        ]
    )


class _OrderFilteredSilver(Silver):
    """A Silver view that filters sales, orders and payments by a predicate on `order_id`."""

    def __init__(self, silver: Silver, order_filter: Column):
        self._silver = silver
        self._is_wanted = order_filter

    def table(self, name: str) -> DataFrame:
        df = self._silver.table(name)
        return df.filter(self._is_wanted) if "order_id" in df.columns else df


def _sync_star_schemas(
    warehouse: Warehouse, audit_version: Progress, fact_was_current: bool
) -> None:
    """Rebuild or merge each star schema in the warehouse. Rebuilt tables record the withdrawal audit version applied."""

    def needs_refresh(fact_name: str) -> bool:
        tables = [
            warehouse.table(f"gold/{name}")
            for name in (fact_name, "dim_customers", "dim_products")
        ]
        return tables[0].exists() and any(
            table.exists() and table.progress()[:1] != audit_version for table in tables
        )

    incremental_fact = IncrementalFact(warehouse)
    if needs_refresh("fact_sales"):
        feed_reader = make_feed_reader(warehouse.spark, warehouse.root)
        progress = _build_provenance(warehouse, audit_version)
        build_fact = (
            partial(_build_corrected_fact, warehouse)
            if fact_was_current
            else fact_sales
        )
        refresh_star_schema(
            feed_reader, warehouse, progress=progress, fact_sales=build_fact
        )
    if incremental_fact.table.exists():
        incremental_fact.apply_new_loads()
    if needs_refresh("fact_transactions"):
        sales_df = warehouse.table("gold/fact_transactions").read()
        if "id_origin" in sales_df.columns:
            refresh_all_formats(
                warehouse,
                not sales_df.filter("id_origin = 'absent'").isEmpty(),
                audit_version,
            )
        else:
            warehouse.store(
                "gold/fact_transactions",
                build_fact_transactions(CurrentSilver(warehouse)),
                audit_version,
            )
