"""Star schema for all source formats, including JSON sales, customers in other CSV dialects and sales with no id."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.relational import union_by_name
from smeltery.plans.bronze.loading import (
    bronze_table,
    load_csv_feeds,
    load_documents,
    load_by_file_kind,
)
from smeltery.plans.bronze.other_formats import (
    DIALECT_CUSTOMERS,
    load_dialect_files,
    load_json_files,
)
from smeltery.plans.gold.dimensions import dim_customers, dim_products
from smeltery.plans.gold.facts import build_fact_transactions
from smeltery.plans.silver.documents import read_all_format_records
from smeltery.plans.silver.layer import StoredSilver
from smeltery.plans.silver.transactions import clean_across_formats
from smeltery.session import run_concurrently
from smeltery.sources.feeds import CUSTOMERS_C, Feed
from smeltery.sources.stage import CSV, DIALECTS, JSON, XML
from smeltery.storage.table import Progress
from smeltery.storage.warehouse import Warehouse

_LOADERS = {
    XML: load_documents,
    CSV: load_csv_feeds,
    JSON: load_json_files,
    DIALECTS: load_dialect_files,
}


def refresh_all_formats(
    warehouse: Warehouse, keep_missing_ids: bool, progress: Progress = ()
) -> None:
    """Rebuild Silver, `gold/fact_transactions` and both dimensions from all Bronze tables."""

    def read_bronze(feed: Feed) -> DataFrame:
        sources = [feed, DIALECT_CUSTOMERS] if feed is CUSTOMERS_C else [feed]
        return union_by_name(
            bronze_table(warehouse, source).read() for source in sources
        )

    sales = clean_across_formats(read_all_format_records(warehouse), keep_missing_ids)
    silver = StoredSilver(warehouse).refresh(read_bronze, transactions=sales)
    gold_tables = {
        "gold/fact_transactions": build_fact_transactions(
            silver, "source_format", "id_origin"
        ),
        "gold/dim_customers": dim_customers(silver),
        "gold/dim_products": dim_products(silver),
    }
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.store(name, gold_tables[name], progress),
        gold_tables,
    )


def all_formats_to_star_schema(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    keep_missing_ids: bool = True,
) -> DataFrame:
    """Load XML, JSON, CSV and CSV dialect files into the star schema and return the fact table, one row per sale.

    Identical sales delivered in both XML and JSON are deduplicated. With `keep_missing_ids`, records with an amount
    but no id are also kept as sales. `source_format` and `id_origin` record the lineage of each sale and its id.
    """
    warehouse = Warehouse(spark, output_root)
    load_by_file_kind(folder, warehouse, _LOADERS)
    refresh_all_formats(warehouse, keep_missing_ids)
    return warehouse.table("gold/fact_transactions").read()
