"""Globally sorted table exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from smeltery.operators.numbering import add_row_numbers
from smeltery.plans.silver.current import get_current_silver
from smeltery.storage.parquet import sort_across_files
from smeltery.storage.warehouse import Warehouse


def export_sorted(df: DataFrame, warehouse: Warehouse, name: str) -> DataFrame:
    """Write `df` globally sorted by all columns, nulls last, with file names following the sort order.

    Returns the rows with a `sort_position`, which is derived from file metadata to avoid a second sort.
    """
    stored_df = warehouse.store(
        name, sort_across_files(df, *map(asc_nulls_last, df.columns))
    )
    with_offsets = stored_df.withColumns(
        {"block": col("_metadata.file_name"), "offset": col("_metadata.row_index")}
    )
    return add_row_numbers(with_offsets, "sort_position").select(
        "sort_position", *df.columns
    )


def sorted_output(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Export the cleaned customers, sorted by name across all output files."""
    customers = get_current_silver(spark, folder).table("customers")
    export_df = customers.select(
        "full_name", "customer_id", "clean_email", "loyalty_tier"
    )
    return export_sorted(
        export_df, Warehouse(spark, output_root), "export/customers_by_name"
    )
