"""Full refresh jobs for the star schema. Each table is overwritten atomically, so interrupted jobs are safe to rerun."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from smeltery.operators.relational import literal_rows, union_by_name
from smeltery.plans.bronze.loading import bronze_table, load_stage
from smeltery.plans.gold.dimensions import dim_customers, dim_products
from smeltery.plans.gold.facts import fact_sales, build_fact_transactions
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.flat import refresh_flat_table
from smeltery.plans.silver.layer import TABLE_NAMES, Silver, StoredSilver
from smeltery.session import run_concurrently
from smeltery.sources.feeds import TRANSACTIONS, Feed
from smeltery.sources.raw import FeedReader
from smeltery.sources.xml.extraction import with_record_origin
from smeltery.storage.table import Progress
from smeltery.storage.warehouse import Warehouse

# Maps each Gold table to its builder and the Silver tables it depends on.
STAR_SCHEMA = {
    "fact_sales": (fact_sales, TABLE_NAMES),
    "dim_customers": (dim_customers, ("customers",)),
    "dim_products": (dim_products, ("products",)),
}


def refresh_star_schema(
    feed_reader: FeedReader,
    warehouse: Warehouse,
    gold_tables: tuple[str, ...] = tuple(STAR_SCHEMA),
    progress: Progress = (),
    **builders: Callable[[Silver], DataFrame],
) -> None:
    """Refresh the stored Silver tables that the given Gold tables depend on, then overwrite those Gold tables.

    `builders` can override a table's default builder with a cheaper one that produces the same rows.
    """
    silver_tables = [
        table
        for table in TABLE_NAMES
        if any(table in STAR_SCHEMA[name][1] for name in gold_tables)
    ]
    silver = StoredSilver(warehouse).refresh(feed_reader, silver_tables)

    def overwrite_table(name: str) -> None:
        warehouse.store(
            f"gold/{name}", builders.get(name, STAR_SCHEMA[name][0])(silver), progress
        )

    run_concurrently(warehouse.spark, overwrite_table, gold_tables)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and the first column's distinct count for each stored Silver and Gold table."""
    table_names = [f"silver/{name}" for name in TABLE_NAMES] + [
        f"gold/{name}" for name in STAR_SCHEMA
    ]
    tables = {
        name.replace("/", "_"): warehouse.table(name).read() for name in table_names
    }
    id_dfs = [
        df.selectExpr(f"'{name}' table_name", f"{df.columns[0]} id", "1 one")
        for name, df in tables.items()
    ]
    placeholder_df = literal_rows(
        warehouse.spark, [(name,) for name in tables], "table_name string"
    )
    return (
        union_by_name([*id_dfs, placeholder_df])
        .groupBy("table_name")
        .agg(
            count("one").alias("row_count"), count_distinct("id").alias("distinct_ids")
        )
    )


def gold_fact_sales(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Write the sales fact: one sale per order, date and customer name, with the attributes of all four lookups."""
    return _refresh_gold_table(spark, folder, output_root, "fact_sales")


def gold_dim_customers(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Write the customer dimension."""
    return _refresh_gold_table(spark, folder, output_root, "dim_customers")


def gold_dim_products(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Write the product dimension."""
    return _refresh_gold_table(spark, folder, output_root, "dim_products")


def gold_fact_transactions(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Write the sales fact at transaction grain, with foreign keys to both dimensions."""
    return Warehouse(spark, output_root).store(
        "gold/fact_transactions",
        build_fact_transactions(get_current_silver(spark, folder)),
    )


def warehouse_full_refresh(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild every Silver and Gold table from the raw tables, and return a summary of the stored tables."""
    warehouse = Warehouse(spark, output_root)
    refresh_star_schema(make_feed_reader(spark, folder), warehouse)
    return summarize_tables(warehouse)


def files_to_star_schema(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Load staged XML and CSV files through Bronze and Silver into the star schema, and return the sales fact."""
    warehouse = Warehouse(spark, output_root)
    load_stage(folder, warehouse)

    def read_bronze(feed: Feed) -> DataFrame:
        return (
            with_record_origin(refresh_flat_table(warehouse))
            if feed is TRANSACTIONS
            else bronze_table(warehouse, feed).read()
        )

    refresh_star_schema(read_bronze, warehouse)
    return warehouse.table("gold/fact_sales").read()


def _refresh_gold_table(
    spark: SparkSession, folder: str, output_root: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_root)
    refresh_star_schema(make_feed_reader(spark, folder), warehouse, (name,))
    return warehouse.table(f"gold/{name}").read()
