"""Check that file streams are up to date after each micro-batch and tolerate crashes and batch replays."""

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.streaming import DataStreamWriter

from smeltery.plans.bronze.loading import bronze_table
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.upserts import MergedSilver
from smeltery.sources.feeds import PAYMENTS
from smeltery.sources.raw import make_raw_feed_reader
from smeltery.storage.load_table import REJECTS
from smeltery.streaming.channel_sales import ChannelSales, start_channel_sales_stream
from smeltery.streaming.current_state import (
    follow_orders,
    follow_transactions,
    get_order_status_table,
)
from smeltery.streaming.ingestion import (
    get_flat_table,
    start_csv_stream,
    start_xml_stream,
)
from smeltery.streaming.monitoring import get_daily_quality_table, follow_quality
from smeltery.streaming.payment_matching import (
    PaymentMatchStore,
    follow_payments,
    to_event_spans,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, select_columns, run_job_sql
from tests.support.faults import stopping_at
from tests.support.tables import (
    SCHEMAS,
    to_arrow_table,
    append_to_tables,
    write_loose_files,
    read_table,
)

STREAMED_TABLES = ("raw_transactions", "raw_orders_a", "raw_orders_c", "raw_payments")


@pytest.fixture(autouse=True)
def streams_leave_no_scratch_behind(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    yield
    assert set(checkpoint_dir.iterdir()) == paths_before


def deliver_in_batches(source_dir, landing_dir, table_names):
    """Append the given tables to `landing_dir` in three random batches, yielding the cumulative data after each."""
    rng = random.Random(0)
    tables = {name: read_table(source_dir, name) for name in table_names}
    delivered = {name: [] for name in table_names}
    for rows in tables.values():
        rng.shuffle(rows)
    for batch_index in range(3):
        for name, rows in tables.items():
            append_to_tables(landing_dir, **{name: rows[batch_index::3]})
            delivered[name] += rows[batch_index::3]
        yield {
            name: to_arrow_table(rows, SCHEMAS[name])
            for name, rows in delivered.items()
        }


def run_with_replay(start_stream):
    """Crash the stream between processing a batch and committing its checkpoint, then restart it to force a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def register_crashing(writer, handler):
        def process_then_crash(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("crashed by the test")

        return original_foreach_batch(writer, process_then_crash)

    with patch.object(
        DataStreamWriter, "foreachBatch", register_crashing
    ), pytest.raises(Exception, match="crashed"):
        start_stream().awaitTermination()
    start_stream().awaitTermination()


@pytest.mark.parametrize(
    ("name", "follow", "read"),
    [
        (
            "stream_transactions_dedup",
            follow_transactions,
            lambda warehouse: MergedSilver(warehouse).table("transactions"),
        ),
        (
            "stream_order_status",
            follow_orders,
            lambda warehouse: get_order_status_table(warehouse).read(),
        ),
        (
            "stream_quality_by_day",
            follow_quality,
            lambda warehouse: get_daily_quality_table(warehouse).read(),
        ),
        (
            "stream_payment_match",
            follow_payments,
            lambda warehouse: PaymentMatchStore(warehouse).read(),
        ),
    ],
)
def test_table_is_up_to_date_after_each_replayed_batch(
    odd_folder, warehouse, tmp_path, name, follow, read
):
    landing_dir = str(tmp_path / "inbox")
    for delivered in deliver_in_batches(odd_folder, landing_dir, STREAMED_TABLES):
        run_with_replay(lambda: follow(landing_dir, warehouse))
        assert_same_rows(read(warehouse), run_job_sql(name, odd_folder, **delivered))


def test_channel_totals_recover_from_crash_at_each_commit(
    spark, odd_folder, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "inbox")
    orders_df = get_current_silver(spark, odd_folder).table("orders")
    for delivered in deliver_in_batches(odd_folder, landing_dir, ["raw_transactions"]):
        for table in ("channel_sales_counted", "channel_sales"):
            with stopping_at(table):
                start_channel_sales_stream(
                    landing_dir, warehouse, orders_df
                ).awaitTermination()
        run_with_replay(
            lambda: start_channel_sales_stream(landing_dir, warehouse, orders_df)
        )
        assert_same_rows(
            ChannelSales(warehouse).read(),
            run_job_sql("stream_sales_by_channel", odd_folder, **delivered),
        )


def test_xml_files_are_loaded_or_quarantined_exactly_once(
    odd_folder, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "inbox")
    for delivered in deliver_in_batches(odd_folder, landing_dir, ["landed_xml"]):
        run_with_replay(lambda: start_xml_stream(landing_dir, warehouse))
        files = delivered["landed_xml"].to_pylist()
        assert_same_rows(
            get_flat_table(warehouse).read(), brute_force.parse_flat_xml_rows(files)
        )
    quarantined = [file for file in files if not brute_force.usable_text(file)]
    columns = ("file_name", "content")
    assert_same_rows(
        select_columns(get_flat_table(warehouse).read(REJECTS), *columns),
        select_columns(quarantined, *columns),
    )


def test_running_stream_ingests_csv_files_on_arrival(odd_folder, warehouse, tmp_path):
    files = read_table(odd_folder, "landed_csv")
    upload_dir = tmp_path / "uploads"
    stage_dir = tmp_path / "stage"
    write_loose_files(upload_dir, files)
    query = start_csv_stream(
        write_loose_files(stage_dir, []), warehouse, interval="100 milliseconds"
    )
    try:
        for batch in (slice(0, 10), slice(10, None)):
            for file in files[batch]:
                (stage_dir / file["file_name"]).hardlink_to(
                    upload_dir / file["file_name"]
                )
            query.processAllAvailable()
            expected = brute_force.parse_feed_rows(files[: batch.stop], PAYMENTS)
            assert_same_rows(
                bronze_table(warehouse, PAYMENTS).read(),
                expected,
                ignore=["ingested_at"],
            )
    finally:
        query.stop()


def test_late_arriving_file_with_old_timestamp_is_loaded(warehouse, tmp_path):
    for month in (12, 1):
        file = {
            "file_name": f"{month}_Payments.csv",
            "content": "header\nP1",
            "landed_at": datetime(2024, month, 1),
        }
        start_csv_stream(
            write_loose_files(tmp_path / "stage", [file]), warehouse
        ).awaitTermination()
    assert bronze_table(warehouse, PAYMENTS).read().count() == 2


def test_splitting_skewed_orders_preserves_payment_matches(
    spark, odd_folder, warehouse
):
    match_store = PaymentMatchStore(warehouse, spans_per_split=5)
    spans_df = to_event_spans(make_raw_feed_reader(spark, odd_folder))
    for batch_df in spans_df.randomSplit([1.0, 1.0], seed=0):
        match_store.apply(batch_df)
    assert_same_rows(
        match_store.read(), run_job_sql("stream_payment_match", odd_folder)
    )
