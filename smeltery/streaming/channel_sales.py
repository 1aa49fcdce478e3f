"""Running totals of deduplicated sales per day and channel.

A correction can move a sale to another day or order, and a streaming aggregation cannot retract it. The counted
version of each sale is therefore stored, and each micro-batch subtracts the versions it supersedes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_sum, when
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.numbers import MONEY, to_money
from smeltery.operators.ranges import key_range_predicate
from smeltery.operators.relational import union_by_name
from smeltery.plans.gold.lookups import ORDER_LOOKUP
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.transactions import LATEST_COPY
from smeltery.plans.silver.upserts import ROW_KEY, keyed_transactions
from smeltery.storage.keyed_table import KeyedTable
from smeltery.storage.scratch import scratch_scope
from smeltery.storage.table import Table
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.runtime import read_raw_streams, start

_GROUP_KEYS = ("order_date", "channel", "currency")
_TOTALS_SCHEMA = f"order_date date, channel string, currency string, n_sales bigint, n_amounts bigint, total_amount {MONEY}"
_CHANNELS_SCHEMA = "order_id string, channel string"
_COUNTED_SALES_SCHEMA = (
    f"{ROW_KEY} binary, ingested_at timestamp_ntz, order_id string, order_date date, currency string, amount double, "
    "transaction_id string, replaced_order_id string, replaced_order_date date"
)


class ChannelSales:
    """State tables for the running totals, the counted sales and the order-to-channel lookup."""

    def __init__(self, warehouse: Warehouse):
        self.totals = Table(
            warehouse.spark, warehouse.folder("gold/channel_sales"), _TOTALS_SCHEMA
        )
        folder = warehouse.folder("gold/channel_sales_counted")
        self.counted = KeyedTable(
            warehouse.spark,
            folder,
            _COUNTED_SALES_SCHEMA,
            ROW_KEY,
            sorted_by="transaction_id",
        )
        self.channels = Table(
            warehouse.spark, warehouse.folder("gold/order_channels"), _CHANNELS_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return `n_sales` and `total_amount` per order date, channel and currency."""
        return self.totals.read().drop("n_amounts")

    @scratch_scope()
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of keyed transactions. Both writes record the batch ID, so replays are idempotent."""
        progress = (batch_id,)
        if self.counted.progress() != progress:
            replaced_cols = {
                f"replaced_{column}": col(f"replaced.{column}")
                for column in LATEST_COPY.smallest
            }
            self.counted.upsert(
                self.counted.improvements(batch_df, LATEST_COPY).withColumns(
                    replaced_cols
                ),
                progress,
            )
        if self.totals.progress() != progress:
            deltas = _compute_deltas(
                self.counted.written_rows(after=self.counted.version() - 1)
            )
            channels = self.channels.read()
            channels = channels.filter(
                key_range_predicate(channels, deltas, "order_id")
            )
            channels = channels.join(
                deltas.select("order_id").distinct(), "order_id", "left_semi"
            )
            changes = _sum_measures(deltas, "order_id", "order_date", "currency").join(
                channels, "order_id", "left"
            )
            totals = _sum_measures(
                union_by_name([self.totals.read(), changes]), *_GROUP_KEYS
            ).filter("n_sales > 0")
            total_or_null = when(col("n_amounts") > 0, col("total_amount"))
            self.totals.replace(
                totals.withColumn("total_amount", total_or_null), progress
            )


def start_channel_sales_stream(
    folder: str, warehouse: Warehouse, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `ChannelSales` from raw transactions.

    The cleaned `orders` are read only on the first start, so a sale is always retracted from its original channel.
    """
    sales = ChannelSales(warehouse)
    if not sales.channels.exists():
        sales.channels.replace(
            ORDER_LOOKUP.choose(orders)
            .select("order_id", "channel")
            .sortWithinPartitions("order_id")
        )
    keyed_df = keyed_transactions(read_raw_streams(warehouse.spark, folder))
    projected_df = keyed_df.select(
        [column for column in keyed_df.columns if column in sales.counted.columns]
    )
    return start(projected_df, sales.apply, sales.totals, interval)


def stream_sales_by_channel(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    interval: str | None = None,
    orders_folder: str | None = None,
) -> DataFrame:
    """Stream raw transactions into daily sales per channel, deduplicating resent sales.

    Orders are read once from `orders_folder`, which defaults to the transactions folder.
    """
    warehouse = Warehouse(spark, output_root)
    orders = get_current_silver(spark, orders_folder or folder).table("orders")
    start_channel_sales_stream(folder, warehouse, orders, interval).awaitTermination()
    return ChannelSales(warehouse).read()


def _compute_deltas(upserted_df: DataFrame) -> DataFrame:
    """Emit a positive delta for each upserted sale and a negative delta for the version it replaces, if any."""
    signed_df = upserted_df.selectExpr(
        "stack(2, 1, order_id, order_date, -1, replaced_order_id, replaced_order_date) AS (sign, order_id, order_date)",
        "currency",
        "amount",
    )
    sign = col("sign")
    amount = to_money(col("sign") * col("amount"))
    return signed_df.filter("order_id IS NOT NULL").withColumns(
        {
            "n_sales": sign,
            "n_amounts": when(amount.isNull(), 0).otherwise(sign),
            "total_amount": amount,
        }
    )


def _sum_measures(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[
            try_sum(name).alias(name)
            for name in ("n_sales", "n_amounts", "total_amount")
        ]
    )
