"""Cleaning rules for customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from smeltery.functions.text import full_name, trim_or_default, validated_email
from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.relational import drop_null_keys, union_by_name
from smeltery.plans.silver.markers import UNKNOWN_CUSTOMER_NAME
from smeltery.sources.feeds import CUSTOMERS_A, CUSTOMERS_C
from smeltery.sources.raw import FeedReader

SCHEMA = (
    "customer_id string, full_name string, clean_email string, loyalty_tier string, signup_source string, "
    "is_active string, ingested_at timestamp_ntz, row_num int"
)
# Rows are versions of the same customer if the raw values of these columns match, before any cleaning.
DEDUP_KEY = ("customer_id", "email", "full_name")
LATEST_VERSION = Preference(
    "ingested_at", ("loyalty_tier", "signup_source", "is_active")
)
IS_ACTIVE = "is_active = 'true'"

_SHARED_COLUMNS = (
    "customer_id",
    "full_name",
    "email",
    "loyalty_tier",
    "signup_source",
    "is_active",
    "ingested_at",
)


def conform_client_a(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform client A's customers to the shared schema, combining first and last name into `full_name`."""
    with_full_name = df.withColumn("full_name", full_name("first_name", "last_name"))
    return with_full_name.select(
        *_SHARED_COLUMNS, lit("CLIENT_A").alias("source_system"), *extra_columns
    )


def conform_client_c(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform client C's customers to the shared schema. `segment` maps to the tier, and `signup_source` is null."""
    renamed = df.withColumnsRenamed(
        {"customer_name": "full_name", "segment": "loyalty_tier"}
    )
    with_signup_source = renamed.withColumn("signup_source", lit(None).cast("string"))
    return with_signup_source.select(
        *_SHARED_COLUMNS, lit("CLIENT_C").alias("source_system"), *extra_columns
    )


def stack_customers(raw: FeedReader, *extra_columns: str) -> DataFrame:
    """Union both clients' raw customers, adding `source_system` and passing through `extra_columns`."""
    return union_by_name(
        [
            conform_client_a(raw(CUSTOMERS_A), *extra_columns),
            conform_client_c(raw(CUSTOMERS_C), *extra_columns),
        ]
    )


def is_active_customer() -> Column:
    """Check whether `is_active` is exactly the string `true`."""
    return expr(IS_ACTIVE)


def get_latest_versions(customers: DataFrame) -> DataFrame:
    """Return the latest version of each customer, including inactive ones."""
    return keep_first(customers, DEDUP_KEY, LATEST_VERSION.order())


def standardize_customers(
    customers: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Clean the name and email, and select the `SCHEMA` columns followed by `extra_columns`."""
    return customers.select(
        "customer_id",
        trim_or_default("full_name", UNKNOWN_CUSTOMER_NAME).alias("full_name"),
        validated_email("email").alias("clean_email"),
        "loyalty_tier",
        "signup_source",
        "is_active",
        "ingested_at",
        lit(1).alias("row_num"),
        *extra_columns,
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Return the cleaned, active customers.

    Deduplication runs before the active filter, so a newer inactive version supersedes an older active one.
    """
    return standardize_customers(
        get_latest_versions(drop_null_keys(customers, "customer_id")).filter(
            is_active_customer()
        )
    )
