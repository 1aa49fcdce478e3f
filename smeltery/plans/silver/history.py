"""History of each customer's tier and active flag, as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.relational import drop_null_keys
from smeltery.operators.temporal import build_validity_periods
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver.customers import stack_customers
from smeltery.storage.warehouse import Warehouse

TRACKED_COLUMNS = ("loyalty_tier", "is_active")


def build_customer_history(customers: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping validity periods of the tier and active flag per client and customer."""
    business_key = ("source_system", "customer_id")
    versions = keep_first(
        drop_null_keys(customers, "customer_id"),
        [*business_key, "ingested_at"],
        Preference(smallest=TRACKED_COLUMNS).order(),
    )
    return build_validity_periods(
        versions, business_key, "ingested_at", TRACKED_COLUMNS
    ).withColumn("is_current", isnull("valid_to"))


def customer_history(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Store the history of each customer's tier and active flag (the customer dimension keeps only the latest)."""
    history = build_customer_history(stack_customers(make_feed_reader(spark, folder)))
    return Warehouse(spark, output_root).store("silver/customer_history", history)
