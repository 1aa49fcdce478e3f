"""Readers for raw tables, which store each feed's uncleaned rows as `raw_<feed>.parquet`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smeltery.sources.feeds import TRANSACTIONS, Feed
from smeltery.sources.records import parse_numeric_fields, with_origin
from smeltery.storage.filesystem import literal_path

FeedReader = Callable[[Feed], DataFrame]
"""A callable that returns a feed's raw rows. Transactions have parsed numeric fields and an `origin` column."""


def raw_table_path(folder: str, feed: Feed) -> str:
    """Return the path of the feed's raw table under `folder`."""
    return f"{folder}/raw_{feed.name}.parquet"


def read_raw(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the feed's raw table without transformations."""
    return spark.read.schema(feed.schema).parquet(
        literal_path(raw_table_path(folder, feed))
    )


def with_stored_origin(scan_df: DataFrame) -> DataFrame:
    """Add `origin` to a Parquet scan from each row's file path and row index, which requires no shuffle."""
    return with_origin(scan_df, col("_metadata.file_path"), col("_metadata.row_index"))


def prepare_raw_scan(scan_df: DataFrame, feed: Feed) -> DataFrame:
    """Conform a batch or streaming scan of a raw table to the `FeedReader` contract."""
    return (
        parse_numeric_fields(with_stored_origin(scan_df))
        if feed is TRANSACTIONS
        else scan_df
    )


def make_raw_feed_reader(spark: SparkSession, folder: str) -> FeedReader:
    """Create a reader for the raw tables in `folder`. Only the requested tables need to exist."""
    return lambda feed: prepare_raw_scan(read_raw(spark, folder, feed), feed)
