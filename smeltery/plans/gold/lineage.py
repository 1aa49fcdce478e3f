"""Source file lineage for the sales fact. Ties left by the fact's own rules go to the file name that sorts first."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from smeltery.operators.dedup import keep_first
from smeltery.operators.relational import drop_null_keys, union_by_name
from smeltery.plans.gold.facts import first_sale_per_order
from smeltery.plans.gold.lookups import (
    CUSTOMER_LOOKUP,
    ORDER_LOOKUP,
    PAYMENT_LOOKUP,
    PRODUCT_LOOKUP,
    Lookup,
    enrich,
)
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver import customers, transactions
from smeltery.plans.silver.layer import DerivedSilver
from smeltery.plans.silver.orders import clean_orders
from smeltery.sources.feeds import ORDERS_A, ORDERS_C, PAYMENTS, TRANSACTIONS


def _make_file_lookup(lookup: Lookup, output_column: str, *tiebreakers: str) -> Lookup:
    return replace(
        lookup,
        attributes={"file_name": output_column},
        preference=lookup.preference.then(*tiebreakers, "file_name"),
    )


_FILE_LOOKUPS = (
    _make_file_lookup(CUSTOMER_LOOKUP, "customer_file", "signup_source"),
    _make_file_lookup(ORDER_LOOKUP, "order_file"),
    _make_file_lookup(PRODUCT_LOOKUP, "product_file"),
    _make_file_lookup(PAYMENT_LOOKUP, "payment_file", "age"),
)


class _SilverWithLineage(DerivedSilver):
    """Silver lookup tables in which each row retains the `file_name` of its raw source row."""

    def table(self, name: str) -> DataFrame:
        if name == "customers":
            versions_df = drop_null_keys(
                customers.stack_customers(self._raw, "file_name"), "customer_id"
            )
            latest_df = keep_first(
                versions_df,
                customers.DEDUP_KEY,
                customers.LATEST_VERSION.then("file_name").order(),
            )
            return customers.standardize_customers(
                latest_df.filter(customers.is_active_customer()), "file_name"
            )
        if name == "orders":
            return clean_orders(
                union_by_name([self._raw(ORDERS_A), self._raw(ORDERS_C)])
            )
        if name == "payments":
            age = expr("TIMESTAMP_NTZ'1970-01-01' - ingested_at")
            return drop_null_keys(self._raw(PAYMENTS), "payment_id").withColumn(
                "age", age
            )
        return super().table(name)


def fact_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source files of each fact row's sale, customer, order, product and payment.

    `n_copies` is the number of times the sale was delivered and `first_seen` is its earliest delivery. A file column
    is null when its lookup has no match.
    """
    feed_reader = make_feed_reader(spark, folder)
    sales_df = transactions.clean_with_duplicate_counts(
        drop_null_keys(feed_reader(TRANSACTIONS), "trans_id"), "file_name"
    )
    deduplicated_df = first_sale_per_order(sales_df, "file_name").withColumnRenamed(
        "file_name", "transaction_file"
    )
    return enrich(
        deduplicated_df, _SilverWithLineage(feed_reader), _FILE_LOOKUPS
    ).select(
        *("order_id", "order_date", col("full_name").alias("customer_name")),
        *("transaction_id", "transaction_file", "n_copies", "first_seen"),
        *(lookup.attributes["file_name"] for lookup in _FILE_LOOKUPS),
    )
