"""Match sales to payments for the same order, regardless of arrival order.

A stream-stream join without a watermark would keep unbounded state and join every combination of duplicates.
Instead, time is bucketed into periods the length of the matching window, and all events for an ID in a period are
aggregated into a span of their first and last timestamps. Two spans match if the gap between them is within the
window, and their earliest match time is the later of their first timestamps.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_dt_interval,
    sequence,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.text import fingerprint, is_blank
from smeltery.operators.dedup import Preference
from smeltery.operators.ranges import key_range_predicate
from smeltery.operators.relational import union_by_name
from smeltery.operators.skew import grid_join, skew_aware_semi_join
from smeltery.sources.feeds import PAYMENTS, TRANSACTIONS
from smeltery.sources.raw import FeedReader
from smeltery.storage.keyed_table import KeyedTable
from smeltery.storage.scratch import materialize, scratch_scope
from smeltery.storage.table import Table
from smeltery.storage.warehouse import Warehouse
from smeltery.streaming.runtime import read_raw_streams, start

WINDOW_DAYS = 30
# The join is many-to-many within an order, so skewed orders are split at a much lower threshold than in a lookup join.
SPANS_PER_SPLIT = 1000

_MATCH_KEY_COLUMNS = ("order_id", "transaction_id", "payment_id")
_MATCHES_SCHEMA = "order_id string, transaction_id string, payment_id string, matched_at timestamp_ntz, match_key binary"
_SPANS_SCHEMA = "order_id string, is_sale boolean, id string, period bigint, first timestamp_ntz, last timestamp_ntz"


def to_event_spans(read_feed: FeedReader) -> DataFrame:
    """Union the transaction and payment feeds, representing each event as a zero-length span."""
    sales = read_feed(TRANSACTIONS).filter(
        ~is_blank("trans_id") & ~is_blank("order_id")
    )
    payments = read_feed(PAYMENTS).filter(
        "payment_id IS NOT NULL AND order_id IS NOT NULL"
    )
    period = floor(unix_date(col("ingested_at").cast("date")) / WINDOW_DAYS)
    span_cols = [
        period.alias("period"),
        col("ingested_at").alias("first"),
        col("ingested_at").alias("last"),
    ]
    return union_by_name(
        [
            sales.selectExpr(
                "trim(order_id) AS order_id",
                "true AS is_sale",
                "trim(trans_id) AS id",
                "ingested_at",
            ),
            payments.selectExpr(
                "order_id", "false AS is_sale", "payment_id AS id", "ingested_at"
            ),
        ]
    ).select("order_id", "is_sale", "id", *span_cols)


class PaymentMatchStore:
    """State tables for payment matches and previously processed event spans."""

    def __init__(self, warehouse: Warehouse, spans_per_split: int = SPANS_PER_SPLIT):
        folder = warehouse.folder("silver/payment_matches")
        self.matches = KeyedTable(
            warehouse.spark, folder, _MATCHES_SCHEMA, "match_key", sorted_by="order_id"
        )
        self._spans = Table(
            warehouse.spark,
            warehouse.folder("silver/payment_match_spans"),
            _SPANS_SCHEMA,
        )
        self._spans_per_split = spans_per_split

    def read(self) -> DataFrame:
        """Return one row per matched order, transaction and payment, with the earliest `matched_at`."""
        return self.matches.read().drop("match_key")

    @scratch_scope()
    def apply(self, batch_df: DataFrame) -> None:
        """Match a micro-batch's event spans with each other and all earlier spans. Replays leave matches unchanged."""
        history_df = self._spans.read()
        version = self._spans.version()
        self._spans.append(
            _merge_spans(batch_df).sortWithinPartitions("period", "order_id")
        )
        new_df = self._spans.read(after=version)
        probe_df = new_df.withColumn(
            "period", explode(sequence(col("period") - 1, col("period") + 1))
        )
        pruned_df = history_df.filter(
            key_range_predicate(history_df, probe_df, "period")
            & key_range_predicate(history_df, new_df, "order_id")
        )
        history_df = skew_aware_semi_join(
            pruned_df, new_df, "order_id", spread_by=["id"]
        )

        # Keep new sales on the probe side only, so a new sale and a new payment are not paired twice.
        candidates_df = materialize(
            _merge_spans(union_by_name([history_df, new_df.filter("not is_sale")]))
        )
        pairs_df = grid_join(
            candidates_df.withColumn("slot", _span_bucket_key(col("is_sale"))),
            probe_df.select(
                _span_bucket_key(~col("is_sale")).alias("slot"),
                struct("id", "first", "last").alias("partner"),
            ),
            "slot",
            left_id="id",
            right_id="partner.id",
            rows_per_split=self._spans_per_split,
        )
        self.matches.merge(
            _filter_within_window(pairs_df), Preference(smallest=("matched_at",))
        )


def follow_payments(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `PaymentMatchStore` from raw transactions and payments."""
    store = PaymentMatchStore(warehouse)
    spans_df = to_event_spans(read_raw_streams(warehouse.spark, folder))
    return start(
        spans_df, lambda batch_df, _: store.apply(batch_df), store.matches, interval
    )


def stream_payment_match(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream transactions and payments, matching those for the same order loaded within 30 days of each other."""
    warehouse = Warehouse(spark, output_root)
    follow_payments(folder, warehouse, interval).awaitTermination()
    return PaymentMatchStore(warehouse).read()


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    return spans_df.groupBy("order_id", "is_sale", "id", "period").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def _span_bucket_key(is_sale: Column) -> Column:
    return concat_ws("/", is_sale, "period", "order_id")


def _filter_within_window(pairs_df: DataFrame) -> DataFrame:
    matched_at = greatest("first", "partner.first")
    gap = matched_at - least("last", "partner.last")
    return (
        pairs_df.filter(gap <= make_dt_interval(lit(WINDOW_DAYS)))
        .select(
            "order_id",
            _id_for_side(col("is_sale")).alias("transaction_id"),
            _id_for_side(~col("is_sale")).alias("payment_id"),
            matched_at.alias("matched_at"),
        )
        .withColumn("match_key", fingerprint(*_MATCH_KEY_COLUMNS))
    )


def _id_for_side(is_left_side: Column) -> Column:
    return when(is_left_side, col("id")).otherwise(col("partner.id"))
