"""Sales fact table at line-item grain.

The other facts attribute a sale's full amount to its first item, because flattened records retain only that item.
This fact allocates the amount across all items in proportion to their value, exact to the cent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    posexplode_outer,
    try_divide,
    try_subtract,
)

from smeltery.functions.numbers import MONEY, to_money
from smeltery.operators.relational import fill_blanks, drop_null_keys
from smeltery.operators.skew import skew_aware_join
from smeltery.plans.bronze.loading import load_csv_feed, load_documents
from smeltery.plans.gold.lookups import PRODUCT_LOOKUP
from smeltery.plans.silver import transactions
from smeltery.plans.silver.markers import TRANSACTION_PLACEHOLDERS
from smeltery.plans.silver.products import clean_products
from smeltery.sources.feeds import PRODUCTS
from smeltery.sources.records import parse_numeric_fields
from smeltery.sources.stage import CSV, XML, get_staged_files
from smeltery.sources.xml.extraction import sales_records, with_record_origin
from smeltery.storage.scratch import materialize, scratch_scope
from smeltery.storage.warehouse import Warehouse

_SALE_COLUMNS = ("transaction_id", "order_id", "order_date", "customer_id", "currency")
_ITEM_COLUMNS = ("sku", "description", "quantity", "unit_price")


def extract_sale_items(documents_df: DataFrame) -> DataFrame:
    """Deduplicate resent sales and explode them into one row per item, with the sale's `origin` and `amount`.

    A sale without items produces one placeholder row, so that no revenue is lost.
    """
    prepared_df = transactions.prepare_for_dedup(
        drop_null_keys(
            with_record_origin(sales_records(documents_df, with_items=True)), "trans_id"
        )
    )
    sales_df = transactions.deduplicate_sales(
        prepared_df, transactions.LATEST_COPY.then("origin")
    )
    items_df = (
        transactions.standardize_transactions(sales_df, "origin", "items")
        .select(
            *_SALE_COLUMNS,
            "origin",
            "amount",
            posexplode_outer("items").alias("index", "item"),
        )
        .withColumns(
            {
                "item_no": expr("ifnull(index, 0) + 1"),
                **{name: col(f"item.{name}") for name in _ITEM_COLUMNS},
            }
        )
        .drop("index", "item")
    )
    return fill_blanks(
        parse_numeric_fields(items_df),
        {name: TRANSACTION_PLACEHOLDERS[name] for name in ("sku", "description")},
    )


def allocate_item_amounts(items_df: DataFrame) -> DataFrame:
    """Add `item_amount`: the sale amount prorated by quantity times price, or split evenly if no item has a value.

    Rounding is applied to running totals rather than individual shares, so the shares always sum to the sale amount.
    """
    sale_window = Window.partitionBy("origin")
    ordered_window = sale_window.orderBy("item_no")
    item_value = coalesce(
        to_money(col("quantity") * col("unit_price")).cast("double"), lit(0.0)
    )
    value_share = try_divide("value_so_far", F.max("value_so_far").over(sale_window))
    cumulative_share = coalesce(
        value_share, col("item_no") / F.max("item_no").over(sale_window)
    )
    previous_total = lag("amount_so_far", default=0).over(ordered_window)
    return (
        items_df.withColumn("value_so_far", F.sum(item_value).over(ordered_window))
        .withColumn("amount_so_far", to_money(col("amount") * cumulative_share))
        .withColumn(
            "item_amount", try_subtract("amount_so_far", previous_total).cast(MONEY)
        )
        .drop("value_so_far", "amount_so_far")
    )


@scratch_scope()
def gold_fact_line_items(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Load the staged XML sales and CSV products, and write one row per line item with its allocated amount."""
    warehouse = Warehouse(spark, output_root)
    documents_df = load_documents(
        get_staged_files(spark, folder, XML), warehouse
    ).read()
    products_df = load_csv_feed(
        get_staged_files(spark, folder, CSV), PRODUCTS, warehouse
    ).read()
    columns = [*_SALE_COLUMNS, "item_no", *_ITEM_COLUMNS, "item_amount"]
    items_df = materialize(
        allocate_item_amounts(extract_sale_items(documents_df)).select(columns)
    )
    fact_df = skew_aware_join(
        items_df,
        PRODUCT_LOOKUP.choose(clean_products(products_df)),
        "sku",
        "left",
        spread_by=["transaction_id"],
    )
    return warehouse.store(
        "gold/fact_line_items",
        fact_df.select(*columns, *PRODUCT_LOOKUP.attributes.values()),
    )
