"""Parse JSON Lines files into flat sales records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    when,
    xxhash64,
)

from smeltery.operators.sizing import spread
from smeltery.sources.records import record_columns, parse_numeric_fields
from smeltery.sources.stage import FileSet

# Numbers are read as strings because senders write them both with and without quotes.
LINE_SCHEMA = """
    TransactionID string,
    Order struct<
        OrderID: string,
        OrderDate: string,
        Customer: struct<CustomerID: string, Name: struct<FirstName: string, LastName: string>, Email: string>
    >,
    Items struct<Item: array<string>>,
    Payment struct<Method: string, Amount: string>
"""
# The first item is parsed separately because one malformed item would make Spark drop the whole array.
ITEM_SCHEMA = "SKU string, Description string, Quantity string, UnitPrice struct<value: string, currency: string>"
_FIELD_PATHS = {
    "trans_id": "record.TransactionID",
    "order_id": "record.Order.OrderID",
    "order_date": "record.Order.OrderDate",
    "customer_id": "record.Order.Customer.CustomerID",
    "first_name": "record.Order.Customer.Name.FirstName",
    "last_name": "record.Order.Customer.Name.LastName",
    "email": "record.Order.Customer.Email",
    "sku": "item.SKU",
    "description": "item.Description",
    "quantity": "item.Quantity",
    "unit_price": "item.UnitPrice.value",
    "currency": "item.UnitPrice.currency",
    "payment_method": "record.Payment.Method",
    "amount": "record.Payment.Amount",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_single_json_object(line: Column) -> Column:
    """Return whether the line is exactly one complete JSON object. The result is never null.

    `from_json` ignores trailing content after the first value, so the line is wrapped in an array with its checksum
    as a sentinel. The sentinel only parses as the second and last element if the line is a single value.
    """
    checksum = xxhash64(line).cast("string")
    wrapped_json = concat(lit("["), line, lit(',{"_checksum":"'), checksum, lit('"}]'))
    parsed_array = from_json(
        wrapped_json, "array<struct<_checksum: string>>", _STRICT_JSON_OPTIONS
    )
    trailing_checksums = F.slice(parsed_array, 2, 2)["_checksum"]
    return line.rlike(r"\A[ \t\r]*+\{") & trailing_checksums.eqNullSafe(array(checksum))


def parse_json(files: FileSet) -> DataFrame:
    """Return one row per non-empty line with its fields, source location, raw text and a `reason` if it is malformed.

    Only the first item is extracted. Malformed lines yield no field values, even for fields before the syntax error.
    """
    line = col("line_text")
    parsed_df = (
        spread(files.lines(), "file_name", "line_no")
        .withColumn("reason", when(~is_single_json_object(line), "broken_json"))
        .withColumn(
            "record",
            when(isnull("reason"), from_json(line, LINE_SCHEMA, _STRICT_JSON_OPTIONS)),
        )
        .withColumn("item", from_json(get("record.Items.Item", 0), ITEM_SCHEMA))
    )
    field_columns = record_columns(
        {field: col(path) for field, path in _FIELD_PATHS.items()}
    )
    return parse_numeric_fields(
        parsed_df.select(
            "file_name", "line_no", *field_columns, "landed_at", "line_text", "reason"
        )
    )
