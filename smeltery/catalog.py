"""Discover warehouse tables and expose them as Spark SQL views."""

from smeltery.plans.bronze.loading import imported_sales_table, bronze_table
from smeltery.plans.bronze.other_formats import DIALECT_CUSTOMERS, get_json_table
from smeltery.plans.gold import facts
from smeltery.plans.gold.dimensions import DIMENSION_COLUMNS
from smeltery.plans.gold.incremental import IncrementalFact, get_latest_fact_table
from smeltery.plans.silver.current import CurrentSilver
from smeltery.plans.silver.layer import TABLE_NAMES
from smeltery.plans.silver.upserts import MERGE_RULES, MergedSilver
from smeltery.session import run_concurrently
from smeltery.sources.feeds import ALL_FEEDS
from smeltery.storage.keyed_table import KeyedTable
from smeltery.storage.load_table import REJECTS, ROWS, LoadTable
from smeltery.storage.table import TableFolder
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.channel_sales import ChannelSales
from smeltery.streaming.current_state import get_order_status_table
from smeltery.streaming.ingestion import get_flat_table
from smeltery.streaming.payment_matching import PaymentMatchStore


def get_stored_tables(warehouse: Warehouse) -> dict[str, TableFolder]:
    """Return every table with a committed write, keyed by name and opened with the appropriate table class."""
    typed_tables = [
        *(bronze_table(warehouse, feed) for feed in (*ALL_FEEDS, DIALECT_CUSTOMERS)),
        imported_sales_table(warehouse),
        get_json_table(warehouse),
        get_flat_table(warehouse),
        *map(MergedSilver(warehouse).keyed, MERGE_RULES),
        get_order_status_table(warehouse),
        PaymentMatchStore(warehouse).matches,
        IncrementalFact(warehouse).table,
        ChannelSales(warehouse).counted,
    ]
    by_folder = {table.folder: table for table in typed_tables}
    tables = {
        name: by_folder.get(warehouse.folder(name)) or warehouse.table(name)
        for name in warehouse.table_names()
    }
    return {name: table for name, table in tables.items() if table.exists()}


def register_views(warehouse: Warehouse) -> list[str]:
    """Register each table's current snapshot as a temporary view, such as `gold_fact_sales`, and return the names.

    Additional `LoadTable` sections also get views, such as `bronze_payments_rejects` and `bronze_payments_files`.
    """
    views = {}
    for name, table in get_stored_tables(warehouse).items():
        view_name = name.replace("/", "_")
        views[view_name] = table.read()
        if isinstance(table, LoadTable):
            views |= {
                f"{view_name}_{section}": table.read(section)
                for section in table.schemas
                if section != ROWS
            }
    for view_name, df in views.items():
        df.createOrReplaceTempView(view_name)
    return list(views)


def publish_views(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Publish each table's current snapshot as a persistent view, such as `gold.fact_sales`, and return the names.

    Each layer becomes a schema in the session catalog, prefixed with `prefix`. If a table has both a full-refresh and
    a merged version, only the newer one is published. Other sessions keep seeing the published snapshot until later
    writes are also published.
    """
    queries = _build_view_queries(warehouse)
    if not queries:
        raise FileNotFoundError(f"There is no table to publish in {warehouse.root}")
    for layer in {name.partition("/")[0] for name in queries}:
        warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{prefix}{layer}`")

    def create_view(name: str) -> str:
        layer, _, view_name = name.partition("/")
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW `{prefix}{layer}`.`{view_name}` AS {queries[name]}"
        )
        return f"{prefix}{layer}.{view_name}"

    return run_concurrently(warehouse.spark, create_view, queries)


def _build_view_queries(warehouse: Warehouse) -> dict[str, str]:
    tables = get_stored_tables(warehouse)
    silver = CurrentSilver(warehouse)
    queries = {
        name: table.as_sql()
        for name, table in tables.items()
        if not name.endswith("_merged")
    }
    for name, table in tables.items():
        if isinstance(table, LoadTable) and REJECTS in table.schemas:
            queries[f"quarantine/{name.partition('/')[2]}_rejects"] = table.as_sql(
                REJECTS
            )
    for name in filter(silver.stored, TABLE_NAMES):
        queries[f"silver/{name}"] = silver.as_sql(name)
        dimension = f"gold/dim_{name}"
        if (
            name in DIMENSION_COLUMNS
            and warehouse.table(dimension).written_ms()
            < silver.stored(name).written_ms()
        ):
            queries[dimension] = (
                f"SELECT {', '.join(DIMENSION_COLUMNS[name])} FROM ({silver.as_sql(name)})"
            )
    if isinstance(fact_table := get_latest_fact_table(warehouse), KeyedTable):
        queries["gold/fact_sales"] = (
            f"SELECT {', '.join(facts.COLUMNS)} FROM ({fact_table.as_sql()})"
        )
    return queries
