"""Refresh a warehouse and publish its layers as catalog schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from smeltery.catalog import publish_views
from smeltery.operators.relational import literal_rows, union_by_name
from smeltery.plans.gold.incremental import files_to_fact_incremental
from smeltery.plans.gold.refresh import STAR_SCHEMA
from smeltery.plans.silver.layer import TABLE_NAMES
from smeltery.sources.feeds import ALL_FEEDS
from smeltery.storage.warehouse import Warehouse

MAIN_TABLES = (
    *(("bronze", feed.name) for feed in ALL_FEEDS),
    *(("silver", name) for name in (*TABLE_NAMES, "xml_flatten")),
    *(("gold", name) for name in STAR_SCHEMA),
)


def count_published_rows(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Count the rows and distinct first-column values of each of the `MAIN_TABLES`, as published in the catalog.

    Documents are identified by file name.
    """

    def select_ids(layer: str, name: str) -> DataFrame:
        df = spark.table(f"`{prefix}{layer}`.{name}").drop("src")
        return df.selectExpr(
            f"'{layer}' schema_name",
            f"'{name}' table_name",
            f"{df.columns[0]} id",
            "1 one",
        )

    zero_count_rows = literal_rows(
        spark, MAIN_TABLES, "schema_name string, table_name string"
    )
    return (
        union_by_name([*(select_ids(*table) for table in MAIN_TABLES), zero_count_rows])
        .groupBy("schema_name", "table_name")
        .agg(
            count("one").alias("row_count"), count_distinct("id").alias("distinct_ids")
        )
    )


def publish_warehouse_schemas(
    spark: SparkSession, folder: str, output_root: str | None = None, prefix: str = ""
) -> DataFrame:
    """Ingest new files, apply deletes, publish the bronze, silver and gold schemas, and return their row counts."""
    warehouse = Warehouse(spark, output_root)
    files_to_fact_incremental(spark, folder, warehouse.root)
    publish_views(warehouse, prefix)
    return count_published_rows(spark, prefix)
