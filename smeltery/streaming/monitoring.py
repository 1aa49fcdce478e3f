"""Data quality monitoring for incoming transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.dates import parse_date
from smeltery.functions.text import is_blank
from smeltery.sources.feeds import TRANSACTIONS
from smeltery.storage.table import Table
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.runtime import read_raw_streams, start

SCHEMA = (
    "load_date date, n_rows bigint, n_missing_id bigint, n_bad_date bigint, n_missing_amount bigint, "
    "n_not_positive bigint"
)


def compute_daily_quality(df: DataFrame) -> DataFrame:
    """Count total records and failures of each data quality check per load date."""
    return df.groupBy(col("ingested_at").cast("date").alias("load_date")).agg(
        count("*").alias("n_rows"),
        count_if(is_blank("trans_id")).alias("n_missing_id"),
        count_if(parse_date("order_date").isNull()).alias("n_bad_date"),
        count_if(isnull("amount")).alias("n_missing_amount"),
        count_if(col("amount") <= 0).alias("n_not_positive"),
    )


def get_daily_quality_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of `compute_daily_quality`."""
    return Table(warehouse.spark, warehouse.folder("audit/daily_quality"), SCHEMA)


def follow_quality(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily quality table. The state is one row per day, so each micro-batch overwrites the table."""
    table = get_daily_quality_table(warehouse)
    metrics_df = compute_daily_quality(
        read_raw_streams(warehouse.spark, folder)(TRANSACTIONS)
    )
    return start(
        metrics_df,
        lambda batch_df, _: table.replace(batch_df),
        table,
        interval,
        "complete",
    )


def stream_quality_by_day(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream raw transactions into daily counts of missing IDs, invalid dates and missing or non-positive amounts."""
    warehouse = Warehouse(spark, output_root)
    follow_quality(folder, warehouse, interval).awaitTermination()
    return get_daily_quality_table(warehouse).read()
