"""CSV header validation. Loads rely on file name and field position, so they cannot detect schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    when,
)

from smeltery.sources.feeds import CSV_FEEDS, csv_feed_name
from smeltery.sources.stage import CSV, FileSet, get_staged_files


def check_headers(files: FileSet) -> DataFrame:
    """Compare the feed inferred from each file's name (`feed`) with the one matching its header (`header_feed`).

    The `verdict` is `ok` if they agree, `misnamed` if the header matches a feed that the name does not, `reordered`
    or `changed` if the expected fields have moved or differ, `unknown_feed` if neither matches a feed, or
    `no_header`. Case, whitespace, quotes and byte order marks are ignored.
    """
    header = split(lower(regexp_replace("line_text", r'[\s"\x{FEFF}]', "")), ",")
    headers = (
        files.lines().filter("line_no = 1").select("file_name", header.alias("found"))
    )
    feed = col("feed")
    actual = col("found")
    expected = col("declared")
    feed_fields = {csv_feed.name: lit(list(csv_feed.fields)) for csv_feed in CSV_FEEDS}
    comparison = (
        files.names()
        .join(headers, "file_name", "left")
        .withColumn("feed", csv_feed_name())
        .withColumn(
            "declared",
            coalesce(
                *[when(feed == name, fields) for name, fields in feed_fields.items()]
            ),
        )
        .withColumn(
            "header_feed",
            coalesce(
                *[when(actual == fields, name) for name, fields in feed_fields.items()]
            ),
        )
    )
    verdict = (
        when(actual.isNull(), "no_header")
        .when(feed == col("header_feed"), "ok")
        .when(isnotnull("header_feed"), "misnamed")
        .when(feed.isNull(), "unknown_feed")
        .when(sort_array(actual) == sort_array(expected), "reordered")
        .otherwise("changed")
    )
    return comparison.select(
        "file_name",
        "feed",
        "header_feed",
        verdict.alias("verdict"),
        array_join(array_except(expected, actual), ",").alias("missing_fields"),
        array_join(array_except(actual, expected), ",").alias("unexpected_fields"),
    )


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV files that would load into the wrong columns or be skipped because of their file name."""
    return check_headers(get_staged_files(spark, folder, CSV))
