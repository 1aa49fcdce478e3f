"""Streams that maintain the latest state of sales and orders, by load time rather than stream arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from smeltery.plans.silver import orders
from smeltery.plans.silver.transactions import LATEST_COPY
from smeltery.plans.silver.upserts import MergedSilver, keyed_transactions
from smeltery.storage.keyed_table import KeyedTable
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.runtime import read_raw_streams, start


def follow_transactions(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Merge raw transactions into `MergedSilver`. The table is the only state, and the merge is idempotent."""
    table = MergedSilver(warehouse).keyed("transactions")
    keyed_df = keyed_transactions(read_raw_streams(warehouse.spark, folder))
    return start(
        keyed_df,
        lambda batch_df, _: table.merge(batch_df, LATEST_COPY),
        table,
        interval,
    )


def order_status(clean_orders: DataFrame) -> DataFrame:
    """Return each order's current row, with its row count and first ingestion time."""
    current_row = min_by(
        struct(*clean_orders.drop("order_id").columns), orders.CURRENT_ROW.rank()
    )
    return (
        clean_orders.groupBy("order_id")
        .agg(
            current_row.alias("current"),
            count("*").alias("n_rows"),
            F.min("ingested_at").alias("first_seen"),
        )
        .select("order_id", "current.*", "n_rows", "first_seen")
    )


def get_order_status_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table that stores the output of `order_status`."""
    schema = f"{orders.SCHEMA}, n_rows bigint, first_seen timestamp_ntz"
    return KeyedTable(
        warehouse.spark, warehouse.folder("silver/order_status"), schema, "order_id"
    )


def follow_orders(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Aggregate both clients' orders in the state store and upsert only those updated in each micro-batch."""
    table = get_order_status_table(warehouse)
    status_df = order_status(
        orders.clean_orders(
            orders.stack_orders(read_raw_streams(warehouse.spark, folder))
        )
    )
    return start(
        status_df, lambda batch_df, _: table.upsert(batch_df), table, interval, "update"
    )


def stream_transactions_dedup(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream raw transactions into the Silver table, keeping the latest version of each sale."""
    warehouse = Warehouse(spark, output_root)
    follow_transactions(folder, warehouse, interval).awaitTermination()
    return MergedSilver(warehouse).table("transactions")


def stream_order_status(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream both clients' orders into a table of each order's current status."""
    warehouse = Warehouse(spark, output_root)
    follow_orders(folder, warehouse, interval).awaitTermination()
    return get_order_status_table(warehouse).read()
