"""Steps that union, filter, deduplicate and join rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from smeltery.operators.relational import drop_null_keys, union_by_name
from smeltery.plans.gold import lookups
from smeltery.plans.gold.facts import first_sale_per_order
from smeltery.plans.inputs import make_feed_reader, read_feed
from smeltery.plans.silver import customers, orders, products, transactions
from smeltery.plans.silver.current import get_current_silver
from smeltery.sources.feeds import CUSTOMERS_C, PRODUCTS, TRANSACTIONS


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Conform client C's customers to the shared schema by renaming columns and adding missing ones."""
    return customers.conform_client_c(read_feed(spark, folder, CUSTOMERS_C))


def union_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Union both clients' raw customers, keeping duplicates."""
    return customers.stack_customers(make_feed_reader(spark, folder))


def union_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Union both clients' raw orders, keeping duplicates."""
    return orders.stack_orders(make_feed_reader(spark, folder))


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Drop raw orders with a null `order_id`."""
    return drop_null_keys(union_orders(spark, folder), "order_id")


def drop_control_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Drop footer rows, separator rows and rows without an ID from the raw orders."""
    return union_orders(spark, folder).filter(~orders.is_control_row())


def keep_active(spark: SparkSession, folder: str) -> DataFrame:
    """Filter raw customers and products to active records. The rule is stricter for customers."""
    active_dfs_by_key = {
        "customer_id": union_customers(spark, folder).filter(
            customers.is_active_customer()
        ),
        "sku": read_feed(spark, folder, PRODUCTS).filter(products.is_active_product()),
    }
    return union_by_name(
        df.select(
            lit(key).alias("key_name"),
            col(key).alias("key_value"),
            "is_active",
            "ingested_at",
        )
        for key, df in active_dfs_by_key.items()
    )


def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest raw version of each customer, before inactive customers are filtered out."""
    return customers.get_latest_versions(union_customers(spark, folder)).drop(
        "source_system"
    )


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the latest record for each sale, preserving the raw text of the compared columns."""
    prepared_df = transactions.prepare_for_dedup(
        drop_null_keys(make_feed_reader(spark, folder)(TRANSACTIONS), "trans_id")
    )
    return transactions.deduplicate_sales(prepared_df).select(
        _sale_id(), *TRANSACTIONS.fields[1:], "ingested_at"
    )


def dedup_fact_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate cleaned transactions to the sales fact grain: one row per order, date and name."""
    sales_df = first_sale_per_order(
        get_current_silver(spark, folder).table("transactions")
    )
    return sales_df.select(_sale_id(), *transactions.COLUMNS[1:])


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the customer for each cleaned transaction."""
    return _select_lookup_attributes(spark, folder, lookups.CUSTOMER_LOOKUP)


def join_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the order for each cleaned transaction."""
    return _select_lookup_attributes(spark, folder, lookups.ORDER_LOOKUP)


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the product for each cleaned transaction."""
    return _select_lookup_attributes(spark, folder, lookups.PRODUCT_LOOKUP)


def join_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the first payment for each cleaned transaction's order."""
    return _select_lookup_attributes(spark, folder, lookups.PAYMENT_LOOKUP)


def _select_lookup_attributes(
    spark: SparkSession, folder: str, lookup: lookups.Lookup
) -> DataFrame:
    silver = get_current_silver(spark, folder)
    enriched_df = lookups.enrich(silver.table("transactions"), silver, [lookup])
    return enriched_df.select(_sale_id(), lookup.key, *lookup.attributes.values())


def _sale_id() -> Column:
    return transactions.comparable_id().alias("sale_id")
