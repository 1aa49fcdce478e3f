"""Reports on sale corrections, both sent by source systems and inferred from other feeds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from smeltery.functions.text import is_blank
from smeltery.operators.relational import any_of, drop_null_keys
from smeltery.plans.gold.lookups import (
    CUSTOMER_LOOKUP,
    ORDER_LOOKUP,
    PRODUCT_LOOKUP,
    enrich,
)
from smeltery.plans.inputs import make_feed_reader
from smeltery.plans.silver import transactions
from smeltery.plans.silver.current import get_current_silver
from smeltery.plans.silver.layer import Silver
from smeltery.plans.silver.markers import (
    TRANSACTION_PLACEHOLDERS,
    UNKNOWN_CUSTOMER_NAME,
    UNKNOWN_DATE,
)
from smeltery.sources.feeds import TRANSACTIONS

# The fact table's lookups, configured to return the attributes that also appear on the sale.
_IMPUTATION_LOOKUPS = (
    replace(
        ORDER_LOOKUP,
        attributes={
            "order_date": "known_order_date",
            "customer_id": "known_customer_id",
        },
    ),
    replace(
        CUSTOMER_LOOKUP,
        attributes={"full_name": "known_full_name", "clean_email": "known_email"},
    ),
    replace(PRODUCT_LOOKUP, attributes={"product_name": "known_description"}),
)
_PLACEHOLDERS = {**TRANSACTION_PLACEHOLDERS, "order_date": UNKNOWN_DATE}


def find_corrected_sales(records: DataFrame) -> DataFrame:
    """Return sales whose order ID or date differs between the first load and the retained record, with both versions."""
    sale_versions = transactions.prepare_for_dedup(drop_null_keys(records, "trans_id"))
    first_version = F.min(struct("ingested_at", *transactions.LATEST_COPY.smallest))
    return (
        sale_versions.groupBy(*transactions.sale_dedup_key())
        .agg(
            count("*").alias("n_copies"),
            first_version.alias("first"),
            F.min(transactions.LATEST_COPY.rank()).alias("kept"),
            F.max("ingested_at").alias("last_loaded_at"),
        )
        .filter(
            "first.order_id <> kept.order_id OR first.order_date <> kept.order_date"
        )
        .selectExpr(
            "transaction_id",
            "currency",
            "amount",
            "n_copies",
            "first.order_id AS first_order_id",
            "first.order_date AS first_order_date",
            "first.ingested_at AS first_loaded_at",
            "kept.order_id",
            "kept.order_date",
            "last_loaded_at",
        )
    )


def suggest_placeholder_replacements(silver: Silver) -> DataFrame:
    """Return one row per sale and placeholder that can be imputed from the sale's order, customer or product."""
    fields = [
        name.removeprefix("known_")
        for lookup in _IMPUTATION_LOOKUPS
        for name in lookup.attributes.values()
    ]
    is_missing = {field: col(field) == _PLACEHOLDERS[field] for field in fields}
    incomplete_sales = enrich(
        silver.table("transactions").filter(any_of(is_missing.values())),
        silver,
        _IMPUTATION_LOOKUPS,
    )
    suggestions = [
        when(is_missing[field], col(f"known_{field}").cast("string")).alias(field)
        for field in fields
    ]
    id_columns = ["transaction_id", "order_id"]
    value = col("suggested_value")
    return (
        incomplete_sales.select(*id_columns, *suggestions)
        .unpivot(id_columns, fields, "field_name", "suggested_value")
        .filter(
            ~is_blank(value)
            & ~value.isin(UNKNOWN_CUSTOMER_NAME, *_PLACEHOLDERS.values())
        )
    )


def sale_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """List sales whose order or date was changed by a later version, which restates closed periods."""
    return find_corrected_sales(make_feed_reader(spark, folder)(TRANSACTIONS))


def placeholder_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest replacements for placeholder values in sales, using the order, customer and product feeds."""
    return suggest_placeholder_replacements(get_current_silver(spark, folder))
