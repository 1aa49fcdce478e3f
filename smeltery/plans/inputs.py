"""Input readers for uncleaned data, from a folder's raw tables or, if the folder is a warehouse, its Bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.relational import union_by_name
from smeltery.plans.bronze.loading import imported_sales_table, bronze_table
from smeltery.plans.silver.flat import read_flat_records
from smeltery.sources.feeds import TRANSACTIONS, Feed
from smeltery.sources.raw import FeedReader, make_raw_feed_reader, read_raw
from smeltery.sources.records import parse_numeric_fields
from smeltery.sources.xml.extraction import extract_child_fields, with_record_origin
from smeltery.storage.warehouse import Warehouse


def read_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's rows as delivered, using the feed's schema."""
    warehouse = Warehouse(spark, folder)
    bronze = bronze_table(warehouse, feed)
    dfs = _read_adopted_rows(warehouse, feed)
    if bronze.exists():
        dfs.append(
            extract_child_fields(bronze.read())
            if feed is TRANSACTIONS
            else bronze.read()
        )
    return (
        union_by_name(dfs).select(*feed.fields, "file_name", "ingested_at")
        if dfs
        else read_raw(spark, folder, feed)
    )


def make_feed_reader(spark: SparkSession, folder: str) -> FeedReader:
    """Return a reader that prepares the folder's feeds for cleaning. Only the requested feeds need to exist."""
    warehouse = Warehouse(spark, folder)

    def read_prepared_feed(feed: Feed) -> DataFrame:
        bronze = bronze_table(warehouse, feed)
        dfs = [parse_numeric_fields(df) for df in _read_adopted_rows(warehouse, feed)]
        if bronze.exists():
            dfs.append(
                with_record_origin(read_flat_records(warehouse))
                if feed is TRANSACTIONS
                else bronze.read()
            )
        return union_by_name(dfs) if dfs else make_raw_feed_reader(spark, folder)(feed)

    return read_prepared_feed


def _read_adopted_rows(warehouse: Warehouse, feed: Feed) -> list[DataFrame]:
    table = imported_sales_table(warehouse)
    return [table.read()] if feed is TRANSACTIONS and table.exists() else []
