"""Profiles of the raw tables, before any cleaning. Each table is scanned once per report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from smeltery.functions.dates import month_start, parse_date
from smeltery.functions.numbers import parse_integer, parse_number
from smeltery.functions.text import (
    is_blank,
    is_valid_email,
    normalize_email,
    repaired_email,
)
from smeltery.operators.quantiles import histogram_percentiles
from smeltery.operators.relational import union_by_name
from smeltery.plans.inputs import read_feed
from smeltery.sources.feeds import (
    ALL_FEEDS,
    CUSTOMERS_A,
    CUSTOMERS_C,
    ORDERS_A,
    ORDERS_C,
    TRANSACTIONS,
    Feed,
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank and distinct counts, maximum length and most frequent value for each string column.

    Columns are identified by index until the final select, as their names would dominate the shuffle size.
    """
    qualified_columns, value_dfs = [], []
    for table, df in tables.items():
        exploded = df.select(posexplode(array(*df.columns)))
        value_dfs.append(
            exploded.selectExpr(
                f"pos + {len(qualified_columns)} AS column_no", "col AS value"
            )
        )
        qualified_columns += [(table, column) for column in df.columns]
    value_counts = union_by_name(value_dfs).groupBy("column_no", "value").count()
    zero_count_rows = value_counts.sparkSession.range(
        0, len(qualified_columns), 1, 1
    ).selectExpr("int(id) AS column_no", "0L AS count")

    count = col("count")
    has_value = isnotnull("value")
    measures = {
        "n_rows": F.sum(count),
        "n_null": F.sum(when(~has_value, count).otherwise(0)),
        "n_blank": F.sum(when(has_value & is_blank("value"), count).otherwise(0)),
        "n_distinct": F.count("value"),
        "max_length": F.max(length("value")),
        "top_value": F.min(when(has_value, struct(-count, "value")))["value"],
        "top_count": F.max(when(has_value, count).otherwise(0)),
    }
    table_name, column_name = (
        get(lit(list(labels)), "column_no") for labels in zip(*qualified_columns)
    )
    return (
        union_by_name([value_counts, zero_count_rows])
        .groupBy("column_no")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select(
            table_name.alias("table_name"), column_name.alias("column_name"), *measures
        )
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw string column: null, blank and distinct counts, maximum length and most frequent value."""
    tables = {
        feed: read_feed(spark, folder, feed).select(*feed.fields) for feed in ALL_FEEDS
    }
    return profile_columns(
        {_table_name(feed): df.drop(*feed.numbers) for feed, df in tables.items()}
    )


def unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the date and numeric strings that cleaning silently converts to null or the placeholder date."""
    fields_by_feed = {
        ORDERS_A: ["order_date"],
        ORDERS_C: ["order_date"],
        TRANSACTIONS: ["order_date", "quantity", "unit_price", "amount"],
    }
    raw_value = col("raw_value")
    column_name = col("column_name")
    is_unparseable = (
        when(column_name == "order_date", parse_date(raw_value).isNull())
        .when(
            column_name == "quantity", parse_integer(raw_value, signed=False).isNull()
        )
        .otherwise(parse_number(raw_value).isNull())
    )
    return (
        union_by_name(
            _unpivot_fields(spark, folder, feed, fields)
            for feed, fields in fields_by_feed.items()
        )
        .filter(~is_blank(raw_value) & is_unparseable)
        .groupBy("table_name", "column_name", "raw_value")
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("file_name").alias("n_files"),
            F.min("ingested_at").alias("first_seen"),
        )
    )


def email_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each feed's email addresses by cleaning outcome: clean, normalized, repaired, invalid or missing."""
    email = col("raw_value")
    outcome = (
        when(is_blank(email), "missing")
        .when(~is_valid_email(email), "invalid")
        .when(col("address") != normalize_email(email), "repaired")
        .when(col("address") != email, "normalized")
        .otherwise("clean")
    )
    return (
        union_by_name(
            _unpivot_fields(spark, folder, feed, ["email"])
            for feed in (CUSTOMERS_A, CUSTOMERS_C, TRANSACTIONS)
        )
        .withColumn("address", when(~is_blank(email), repaired_email(email)))
        .groupBy("table_name", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("n_rows"), count_distinct("address").alias("n_addresses")
        )
    )


def load_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report transaction ingestion lag, in days since the order date, by load month."""
    load_date = col("ingested_at").cast("date")
    order_date = parse_date("order_date")
    lag_histogram = (
        read_feed(spark, folder, TRANSACTIONS)
        .groupBy(load_date.alias("load_date"), "order_date")
        .count()
        .withColumns({"order_date": order_date, "load_month": month_start("load_date")})
        .groupBy("load_month", datediff("load_date", "order_date").alias("lag"))
        .agg(
            F.sum(when(isnotnull("order_date"), col("count"))).alias("count"),
            F.sum(
                when(col("order_date") < col("load_month"), col("count")).otherwise(0)
            ).alias("earlier"),
        )
        .filter("count IS NOT NULL")
    )
    return histogram_percentiles(
        lag_histogram,
        ["load_month"],
        "lag",
        {"median_lag": 50, "p95_lag": 95},
        F.max("lag").alias("max_lag"),
        F.sum("earlier").alias("n_earlier_month"),
    )


def _unpivot_fields(
    spark: SparkSession, folder: str, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Return one row per raw row and field, with `table_name`, `column_name`, `raw_value` and lineage columns."""
    df = read_feed(spark, folder, feed)
    unpivoted = df.unpivot(
        ["file_name", "ingested_at"], list(fields), "column_name", "raw_value"
    )
    return unpivoted.withColumn("table_name", lit(_table_name(feed)))


def _table_name(feed: Feed) -> str:
    return f"raw_{feed.name}"
