"""Cleaning rules for transactions.

To preserve revenue, missing values are filled with placeholders and suspect amounts are flagged rather than dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    md5,
    regexp_replace,
    trim,
    when,
)

from smeltery.functions.text import repaired_email, trim_or_default
from smeltery.operators.dedup import Preference, keep_first
from smeltery.operators.relational import fill_blanks, drop_null_keys
from smeltery.plans.silver import markers
from smeltery.plans.silver.orders import order_date_or_default

SCHEMA = (
    "transaction_id string, order_id string, order_date date, customer_id string, full_name string, email string, "
    "sku string, description string, quantity bigint, unit_price double, currency string, payment_method string, "
    "amount double, ingested_at timestamp_ntz, amount_quality_status string, row_num int"
)
COLUMNS = tuple(column.split()[0] for column in SCHEMA.split(","))
LATEST_COPY = Preference("ingested_at", ("order_id", "order_date"))

_SUFFIX_MARKER = "gen"
_GENERATED_SUFFIX_PATTERN = rf"(?<=-){_SUFFIX_MARKER}[0-9a-f]{{32}}\z"


def sale_dedup_key() -> list[Column | str]:
    """Return the deduplication key for sales, which compares strings as delivered.

    Order id and date are excluded so that resending a sale can correct them. Adding zero normalizes -0.0 to 0.0.
    """
    string_columns = [
        "transaction_id",
        "customer_id",
        "email",
        "full_name",
        "sku",
        "description",
        "currency",
        "payment_method",
    ]
    return [
        *string_columns,
        "quantity",
        "unit_price",
        (col("amount") + 0.0).alias("amount"),
    ]


def transaction_id() -> Column:
    """Return the trimmed `trans_id`, falling back to an id generated from the order id and the record's `origin`.

    The suffix is unique and deterministic, whereas a random one would change when a task is retried.
    """
    order_id = coalesce("order_id", lit(markers.GENERATED_ID_NO_ORDER))
    generated_id = concat(
        lit(markers.GENERATED_ID_PREFIX),
        order_id,
        lit(f"-{_SUFFIX_MARKER}"),
        md5("origin"),
    )
    return trim_or_default("trans_id", generated_id)


def has_generated_id() -> Column:
    """Check whether `transaction_id` was generated, and so cannot be traced back to the point of sale."""
    return col("transaction_id").startswith(markers.GENERATED_ID_PREFIX)


def comparable_id() -> Column:
    """Return `transaction_id` without its generated suffix, which has no business meaning."""
    base_id = regexp_replace("transaction_id", _GENERATED_SUFFIX_PATTERN, "")
    return when(has_generated_id(), base_id).otherwise(col("transaction_id"))


def amount_quality() -> Column:
    """Return the data quality flag for `amount`: missing, not positive, or OK."""
    return (
        when(isnull("amount"), markers.AMOUNT_MISSING)
        .when(col("amount") <= 0, markers.AMOUNT_NOT_POSITIVE)
        .otherwise(markers.AMOUNT_OK)
    )


def prepare_for_dedup(records: DataFrame) -> DataFrame:
    """Add `transaction_id` and clean the deduplication tie-breakers, `order_id` and `order_date`."""
    return records.withColumns(
        {
            "transaction_id": transaction_id(),
            "order_id": trim_or_default(
                "order_id", markers.TRANSACTION_PLACEHOLDERS["order_id"]
            ),
            "order_date": order_date_or_default(),
        }
    )


def deduplicate_sales(
    prepared_df: DataFrame, preference: Preference = LATEST_COPY
) -> DataFrame:
    """Keep one row per sale. Rows with generated ids are never treated as duplicates of each other."""
    return keep_first(prepared_df, sale_dedup_key(), preference.order())


def standardize_transactions(
    prepared_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Fill blanks with placeholders, repair emails and flag amounts, then select `COLUMNS` and `extra_columns`."""
    derived_columns = {
        "email": repaired_email("email"),
        "amount_quality_status": amount_quality(),
        "row_num": lit(1),
    }
    return (
        fill_blanks(prepared_df, markers.TRANSACTION_PLACEHOLDERS)
        .withColumns(derived_columns)
        .select(*COLUMNS, *extra_columns)
    )


def clean_transactions(records: DataFrame) -> DataFrame:
    """Clean and deduplicate sales. Records with a null id are dropped, and empty ids are replaced by generated ones."""
    return standardize_transactions(
        deduplicate_sales(prepare_for_dedup(drop_null_keys(records, "trans_id")))
    )


def clean_with_duplicate_counts(records: DataFrame, *tie_breakers: str) -> DataFrame:
    """Like `clean_transactions`, but add each sale's `n_copies`, `first_seen` and the retained row's `tie_breakers`.

    Records with a null id are kept, with a null `transaction_id`.
    """
    preference = LATEST_COPY.then(*tie_breakers)
    prepared_df = prepare_for_dedup(records).withColumn(
        "transaction_id", when(isnotnull("trans_id"), col("transaction_id"))
    )
    sales = prepared_df.groupBy(*sale_dedup_key()).agg(
        F.min(preference.rank()).alias("kept"),
        F.max("ingested_at").alias("ingested_at"),
        count("*").alias("n_copies"),
        F.min("ingested_at").alias("first_seen"),
    )
    deduplicated_df = sales.withColumns(
        {name: col("kept")[name] for name in preference.smallest}
    )
    return standardize_transactions(
        deduplicated_df, "n_copies", "first_seen", *tie_breakers
    )


def clean_keeping_missing_ids(records: DataFrame) -> DataFrame:
    """Like `clean_transactions`, but keep records with a null id if they have an amount, and add `id_origin`."""
    return standardize_transactions(
        deduplicate_sales(
            prepare_for_dedup(_filter_valid_sales(records, keep_missing_ids=True))
        ),
        _id_origin(),
    )


def clean_across_formats(
    records: DataFrame, keep_missing_ids: bool = False
) -> DataFrame:
    """Clean and deduplicate across formats, adding `id_origin`. `source_format` is kept and is the last tie-breaker."""
    sales = deduplicate_sales(
        prepare_for_dedup(_filter_valid_sales(records, keep_missing_ids)),
        LATEST_COPY.then("source_format"),
    )
    return standardize_transactions(sales, "source_format", _id_origin())


def _filter_valid_sales(records: DataFrame, keep_missing_ids: bool) -> DataFrame:
    return records.filter(
        isnotnull("trans_id") | isnotnull("amount") & keep_missing_ids
    )


def _id_origin() -> Column:
    origin = (
        when(isnull("trans_id"), "absent")
        .when(trim("trans_id") == "", "empty")
        .otherwise("given")
    )
    return origin.alias("id_origin")
