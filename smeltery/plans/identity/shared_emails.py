"""Identity resolution by exact match on valid, repaired email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, isnotnull, lit, when

from smeltery.functions.text import is_blank, is_valid_email, repaired_email
from smeltery.operators.components import find_connected_groups
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver.customers import stack_customers


def find_id_conflicts(customers_df: DataFrame) -> DataFrame:
    """Return the customer ids used by both clients, and whether their emails indicate the same person."""
    grouped = _with_email_address(customers_df).groupBy("customer_id", "address")
    counts_df = grouped.agg(
        count_if(col("source_system") == "CLIENT_A").alias("at_a"),
        count_if(col("source_system") == "CLIENT_C").alias("at_c"),
    )
    email_in_a, email_in_c = (
        isnotnull("address") & (col(column) > 0) for column in ("at_a", "at_c")
    )
    match_status = (
        when(bool_or(email_in_a & email_in_c), "same")
        .when(bool_or(email_in_a) & bool_or(email_in_c), "different")
        .otherwise("unknown")
    )
    return (
        counts_df.groupBy("customer_id")
        .agg(
            F.sum("at_a").alias("rows_a"),
            F.sum("at_c").alias("rows_c"),
            match_status.alias("verdict"),
        )
        .filter("rows_a > 0 AND rows_c > 0")
    )


def build_identity_groups(customers_df: DataFrame) -> DataFrame:
    """Group customer ids into connected components by shared email address. An unlinked id forms a group of one."""
    edges_df = _with_email_address(customers_df).select(
        col("customer_id").alias("node"), col("address").alias("link")
    )
    components_df = find_connected_groups(
        edges_df.filter("link IS NOT NULL").distinct()
    )
    return (
        edges_df.select("node")
        .distinct()
        .join(components_df, "node", "left")
        .select(
            col("node").alias("customer_id"),
            coalesce("group_id", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def customer_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the customer ids used by both clients, which would collide in the combined table."""
    return find_id_conflicts(stack_customers(make_feed_reader(spark, folder)))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the customer ids linked by shared email addresses, across both clients."""
    return build_identity_groups(stack_customers(make_feed_reader(spark, folder)))


def _with_email_address(customers_df: DataFrame) -> DataFrame:
    address = when(is_valid_email("email"), repaired_email("email"))
    return customers_df.filter(~is_blank("customer_id")).withColumn("address", address)
