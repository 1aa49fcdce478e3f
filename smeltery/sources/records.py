"""The flat sales record format shared by XML, JSON and raw transaction sources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from smeltery.functions.numbers import parse_integer, parse_number
from smeltery.functions.text import full_name
from smeltery.sources.feeds import TRANSACTIONS

RECORD_SCHEMA = (
    "trans_id string, order_id string, order_date string, customer_id string, full_name string, email string, "
    "sku string, description string, quantity bigint, unit_price double, currency string, payment_method string, "
    "amount double"
)

# A negative quantity or price is a data entry error, while a negative amount may be a refund and keeps its sign.
_NUMERIC_PARSERS = {
    "quantity": lambda text: parse_integer(text, signed=False),
    "unit_price": lambda text: F.abs(parse_number(text)),
    "amount": parse_number,
}


def record_columns(text_columns: Mapping[str, Column]) -> list[Column]:
    """Return the record's fields as string columns, combining `first_name` and `last_name` into `full_name`."""
    text_columns = {
        **text_columns,
        "full_name": full_name(text_columns["first_name"], text_columns["last_name"]),
    }
    return [text_columns[field].alias(field) for field in TRANSACTIONS.fields]


def parse_numeric_fields(df: DataFrame) -> DataFrame:
    """Parse the `quantity`, `unit_price` and `amount` columns as numbers, where present."""
    column_names = set(df.columns)
    return df.withColumns(
        {
            name: parser(col(name))
            for name, parser in _NUMERIC_PARSERS.items()
            if name in column_names
        }
    )


def with_origin(df: DataFrame, *location_columns: Column | str) -> DataFrame:
    """Add `origin`, a string ID that is stable across reads and unique per record, even for exact duplicates."""
    return df.withColumn("origin", concat_ws("/", *location_columns))
