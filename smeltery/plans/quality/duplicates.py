"""Reports on duplicate customer records within a single client load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver.customers import stack_customers


def count_duplicates_per_load(customers: DataFrame) -> DataFrame:
    """Count the rows in each load that share an ID, name and email, comparing raw values."""
    return customers.groupBy(
        "customer_id", "full_name", "email", "source_system", "ingested_at"
    ).agg(count("*").alias("duplicates_count"))


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each customer per client and load."""
    return count_duplicates_per_load(stack_customers(make_feed_reader(spark, folder)))


def singleton_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers that appear exactly once in a load, dropping all rows of duplicated customers."""
    return (
        duplicate_counts(spark, folder)
        .filter("duplicates_count = 1")
        .drop("duplicates_count")
    )
