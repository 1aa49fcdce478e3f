"""Cleaning rules for products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.operators.dedup import Preference
from smeltery.operators.relational import drop_null_keys
from smeltery.sources.feeds import PRODUCTS

SCHEMA = PRODUCTS.schema
CURRENT_ROW = Preference(
    "ingested_at",
    ("product_name", "category", "unit_price", "currency", "is_active", "file_name"),
)


def is_active_product() -> Column:
    """Check whether `is_active` is `true`, ignoring case. Values with surrounding whitespace do not match."""
    return col("is_active").rlike(r"(?i)\Atrue\z")


def clean_products(products: DataFrame) -> DataFrame:
    """Filter to active products with a SKU and take the absolute value of the price. Duplicates are kept."""
    return (
        drop_null_keys(products, "sku")
        .filter(is_active_product())
        .withColumn("unit_price", F.abs("unit_price"))
    )
