"""Customer and product dimensions. They mirror the Silver tables, so keys are not guaranteed to be unique."""

from pyspark.sql import DataFrame

from smeltery.plans.silver.layer import Silver
from smeltery.sources.feeds import PRODUCTS

# Select expressions for each dimension, keyed by its Silver source table.
DIMENSION_COLUMNS = {
    "customers": (
        "customer_id",
        "full_name",
        "clean_email AS email",
        "loyalty_tier",
        "is_active",
    ),
    "products": PRODUCTS.fields,
}


def dim_customers(silver: Silver) -> DataFrame:
    """Build the customer dimension from the active customers."""
    return silver.table("customers").selectExpr(*DIMENSION_COLUMNS["customers"])


def dim_products(silver: Silver) -> DataFrame:
    """Build the product dimension from the active products."""
    return silver.table("products").selectExpr(*DIMENSION_COLUMNS["products"])
