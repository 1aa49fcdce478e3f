"""Referential integrity checks between transactions and their lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, lit, stack

from smeltery.operators.relational import union_by_name
from smeltery.plans.gold.lookups import ALL_LOOKUPS
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.layer import Silver

_KEY = ["lookup_name", "key_value"]


def find_unmatched_keys(silver: Silver) -> DataFrame:
    """Return join keys missing from their lookup table, with transaction counts and first and last seen times."""
    return _count_referenced_keys(silver).join(
        _union_lookup_rows(silver).select(_KEY).distinct(), _KEY, "left_anti"
    )


def find_duplicate_keys(silver: Silver) -> DataFrame:
    """Return duplicate lookup keys and the extra rows a plain join would produce, without running that join."""
    duplicate_keys = (
        _union_lookup_rows(silver)
        .groupBy(_KEY)
        .agg(
            count("*").alias("n_matches"),
            count_distinct("attributes").alias("n_variants"),
        )
        .filter("n_matches > 1")
    )
    extra_rows = (col("n_transactions") * (col("n_matches") - 1)).alias("extra_rows")
    referenced_duplicates = _count_referenced_keys(silver).join(duplicate_keys, _KEY)
    return referenced_duplicates.select(
        *_KEY, "n_transactions", "n_matches", extra_rows, "n_variants"
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the customer, order, product and payment keys in transactions that have no matching lookup row."""
    return find_unmatched_keys(get_current_silver(spark, folder))


def join_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate lookup keys that would fan out sales in a plain join."""
    return find_duplicate_keys(get_current_silver(spark, folder))


def _count_referenced_keys(silver: Silver) -> DataFrame:
    stack_args = [
        column for lookup in ALL_LOOKUPS for column in (lit(lookup.table), lookup.key)
    ]
    return (
        silver.table("transactions")
        .select(stack(lit(len(ALL_LOOKUPS)), *stack_args).alias(*_KEY), "ingested_at")
        .groupBy(_KEY)
        .agg(
            count("*").alias("n_transactions"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )


def _union_lookup_rows(silver: Silver) -> DataFrame:
    return union_by_name(
        silver.table(lookup.table)
        .select(lit(lookup.table), lookup.key, array(*lookup.attributes))
        .toDF(*_KEY, "attributes")
        for lookup in ALL_LOOKUPS
    )
