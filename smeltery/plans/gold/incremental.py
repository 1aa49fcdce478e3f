"""Incremental updates of the sales fact, recomputing only the rows that new input can affect."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from smeltery.functions.dates import timestamp_ntz_literal
from smeltery.functions.text import composite_key
from smeltery.operators.membership import bloom_filter_predicate, join_prefilter
from smeltery.operators.ranges import key_range_predicate
from smeltery.operators.relational import any_of, union_by_name
from smeltery.operators.skew import skew_aware_semi_join
from smeltery.plans.bronze.loading import load_stage
from smeltery.plans.gold import facts
from smeltery.plans.gold.lookups import ALL_LOOKUPS
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver.layer import LOOKUP_KEYS, Silver
from smeltery.plans.silver.transactions import comparable_id
from smeltery.plans.silver.upserts import MERGE_RULES, ROW_KEY, MergedSilver
from smeltery.session import run_concurrently
from smeltery.sources.raw import FeedReader
from smeltery.storage.keyed_table import KeyedTable
from smeltery.storage.scratch import materialize, scratch_scope
from smeltery.storage.table import TableFolder
from smeltery.storage.warehouse import Warehouse

FACT_KEY = "fact_key"
FACT_GRAIN = ("order_id", "order_date", "customer_name")
_JOIN_KEY_BY_TABLE = {lookup.table: lookup.key for lookup in ALL_LOOKUPS}


class IncrementalFact:
    """An incrementally maintained sales fact, equivalent to a full rebuild over all rows merged into `silver`.

    Each row stores its customer and product keys, and each write records the Silver versions it was built from.
    The rows to recompute can therefore be derived from Silver's changes alone, even after an interruption at any
    point, and the fact is updated in a single atomic write.
    """

    def __init__(self, warehouse: Warehouse):
        self.silver = MergedSilver(warehouse)
        schema = f"{facts.SCHEMA}, {FACT_KEY} string, customer_id string, sku string"
        folder = warehouse.folder("gold/fact_sales_merged")
        self.table = KeyedTable(
            warehouse.spark, folder, schema, FACT_KEY, sorted_by="order_id"
        )

    def read(self) -> DataFrame:
        """Read the current fact table."""
        return self.table.read().select(*facts.COLUMNS)

    def apply(self, feed_reader: FeedReader) -> None:
        """Merge raw rows from all feeds into Silver and update the fact. This operation is idempotent."""
        run_concurrently(
            self.table.spark,
            lambda name: self.silver.merge(name, feed_reader),
            MERGE_RULES,
        )
        self._follow_silver()

    def apply_new_loads(self) -> None:
        """Apply the inserts and deletes made to the warehouse's Bronze tables since the last call."""
        merge_tasks = [
            partial(self.silver.merge_new_loads, name) for name in MERGE_RULES
        ]
        unique_key_tables = filter(self.silver.has_one_row_per_key, MERGE_RULES)
        append_tasks = [
            partial(self.silver.append_new_loads, name) for name in unique_key_tables
        ]
        run_concurrently(
            self.table.spark, lambda task: task(), merge_tasks + append_tasks
        )
        self._follow_silver()

    @scratch_scope()
    def _follow_silver(self) -> None:
        sources = {name: self.silver.keyed(name) for name in MERGE_RULES}
        current_versions = tuple(source.version() for source in sources.values())
        processed_versions = self.table.progress()
        if current_versions == processed_versions:
            return
        sales_table = sources["transactions"]
        if not processed_versions:
            self.table.upsert(_build_keyed_fact(self.silver), current_versions)
            return

        changes = {
            name: sources[name].changes(version)
            for name, version in zip(sources, processed_versions)
        }
        stale_df = materialize(self._stale_keys(changes))
        prefilter = key_range_predicate(
            sales_table.changes(), stale_df, "order_id"
        ) & bloom_filter_predicate(stale_df, "order_id")
        candidates_df = materialize(
            sales_table.read(lambda df: df.filter(prefilter)).drop(ROW_KEY)
        )
        recomputed_df = _build_keyed_fact(_ReferencedSilver(candidates_df, self.silver))
        self.table.synchronize(
            stale_df,
            recomputed_df.join(stale_df.select(FACT_KEY), FACT_KEY),
            current_versions,
        )

    def _stale_keys(self, changes: Mapping[str, DataFrame]) -> DataFrame:
        """Return the fact keys that a changed sale may move to or from, or whose lookup attributes may have changed.

        The stored fact is scanned once for all four foreign keys. Keys are compared by hash, since a collision only
        causes a row to be recomputed unnecessarily.
        """
        stored_df = self.table.written_rows()
        key_by_table = _JOIN_KEY_BY_TABLE | {"transactions": "transaction_id"}
        changed_keys = {
            key: union_by_name(
                changes[table].select(key)
                for table in key_by_table
                if key_by_table[table] == key
            )
            for key in ("transaction_id", *LOOKUP_KEYS)
        }
        key_hashes = {
            key: xxhash64(lit(key), key).alias("reference") for key in changed_keys
        }
        changed_df = materialize(
            union_by_name(
                df.select(key_hashes[key]) for key, df in changed_keys.items()
            ).distinct()
        )
        prefilter = any_of(
            run_concurrently(
                self.table.spark,
                lambda key: key_range_predicate(stored_df, changed_keys[key], key),
                changed_keys,
            )
        )
        candidates_df = stored_df.filter(prefilter).withColumn(
            "reference", explode(array(*key_hashes.values()))
        )
        candidates_df = candidates_df.filter(
            bloom_filter_predicate(changed_df, "reference")
        )
        stale_dfs = [
            _with_fact_key(changes["transactions"]),
            candidates_df.join(changed_df, "reference", "left_semi"),
        ]
        return union_by_name(
            df.select(FACT_KEY, "order_id") for df in stale_dfs
        ).distinct()


class _ReferencedSilver(Silver):
    """A Silver view limited to the given sales and the rows they reference, to reduce shuffling on small updates."""

    def __init__(self, sales_df: DataFrame, silver: MergedSilver):
        self._sales = sales_df
        self._silver = silver

        def build_prefilter(name: str) -> Column:
            return join_prefilter(
                silver.keyed(name).changes(), sales_df, _JOIN_KEY_BY_TABLE[name]
            )

        self._near = dict(
            zip(
                _JOIN_KEY_BY_TABLE,
                run_concurrently(
                    sales_df.sparkSession, build_prefilter, _JOIN_KEY_BY_TABLE
                ),
            )
        )

    def table(self, name: str) -> DataFrame:
        if name == "transactions":
            return self._sales
        join_key = _JOIN_KEY_BY_TABLE[name]
        prefilter = self._near[name]
        return self._silver.table(
            name,
            lambda df: skew_aware_semi_join(
                df.filter(prefilter), self._sales, join_key, df.columns
            ),
        )

    def has_one_row_per_key(self, name: str) -> bool:
        return self._silver.has_one_row_per_key(name)


def get_latest_fact_table(warehouse: Warehouse) -> TableFolder | None:
    """Return the most recently written sales fact table (full refresh or incremental), or None if neither exists."""
    tables = [
        table
        for table in (
            warehouse.table("gold/fact_sales"),
            IncrementalFact(warehouse).table,
        )
        if table.exists()
    ]
    return max(tables, key=TableFolder.written_ms, default=None)


def label_changes(
    before_df: DataFrame, after_df: DataFrame, is_affected: Column
) -> DataFrame:
    """Label each row of `after_df` with its `change_kind` relative to `before_df`: inserted, updated or unchanged.

    `is_affected` is a predicate on `order_id` that must match every changed order. Other orders are not shuffled.
    """
    unaffected_df = before_df.filter(~is_affected).withColumn(
        "change_kind", lit("unchanged")
    )
    before_df = before_df.filter(is_affected)
    after_df = after_df.filter(is_affected)
    values = struct(comparable_id().alias("transaction_id"), *facts.COLUMNS[1:])
    change_kind = (
        when(isnull("before"), "inserted")
        .when(values == col("before"), "unchanged")
        .otherwise("updated")
    )
    joined_df = after_df.join(
        before_df.select(*FACT_GRAIN, values.alias("before")), list(FACT_GRAIN), "left"
    )
    return union_by_name(
        [
            joined_df.select(*facts.COLUMNS, change_kind.alias("change_kind")),
            unaffected_df,
        ]
    )


def gold_fact_incremental(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    since: str = "2024-12-01",
) -> DataFrame:
    """Update the stored fact with raw rows ingested on or after `since`, and label the resulting changes.

    The first run bootstraps the fact from the rows ingested before `since`.
    """
    feed_reader = make_feed_reader(spark, folder)
    is_new = col("ingested_at") >= timestamp_ntz_literal(since)
    fact = IncrementalFact(Warehouse(spark, output_root))
    if not fact.table.exists():
        fact.apply(_filter_feeds(feed_reader, ~is_new))
    before_df = fact.read()
    before_version = fact.table.version()
    fact.apply(_filter_feeds(feed_reader, is_new))
    return label_changes(
        before_df,
        fact.read(),
        bloom_filter_predicate(fact.table.changes(before_version), "order_id"),
    )


def files_to_fact_incremental(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Load only newly landed XML and CSV files through Bronze and Silver into the stored fact, and return it.

    The result matches the fact that `files_to_star_schema` builds from all files.
    """
    warehouse = Warehouse(spark, output_root)
    load_stage(folder, warehouse)
    fact = IncrementalFact(warehouse)
    fact.apply_new_loads()
    return fact.read()


def _filter_feeds(feed_reader: FeedReader, condition: Column) -> FeedReader:
    return lambda feed: feed_reader(feed).filter(condition)


def _with_fact_key(sales_df: DataFrame) -> DataFrame:
    return sales_df.withColumn(FACT_KEY, composite_key(*facts.GRAIN))


def _build_keyed_fact(silver: Silver) -> DataFrame:
    return facts.fact_sales(silver, "customer_id", "sku").withColumn(
        FACT_KEY, composite_key(*FACT_GRAIN)
    )
