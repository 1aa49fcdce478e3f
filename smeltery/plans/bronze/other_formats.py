"""Ingestion of JSON transactions and of customer files in other CSV dialects."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from smeltery.operators.relational import union_by_name
from smeltery.plans.bronze.loading import (
    REJECTED_LINES_SCHEMA,
    bronze_table,
    load_lines,
)
from smeltery.sources.csv_lines import (
    declared_dialect,
    decode_with_declared_charset,
    parse_lines,
)
from smeltery.sources.feeds import CUSTOMERS_C
from smeltery.sources.json_lines import parse_json
from smeltery.sources.records import RECORD_SCHEMA
from smeltery.sources.stage import DIALECTS, JSON, FileSet, get_staged_files
from smeltery.storage.load_table import REJECTS, ROWS, LoadTable
from smeltery.storage.warehouse import Warehouse

DIALECT_CUSTOMERS = replace(
    CUSTOMERS_C, name="customers_dialects", endings=DIALECTS.endings
)
PLAIN_DIALECT = {"field_sep": ",", "quote_char": '"', "charset": "UTF-8"}


def get_json_table(warehouse: Warehouse) -> LoadTable:
    """Return the Bronze table for JSON transactions, which are stored as flat records."""
    row_schema = (
        f"file_name string, line_no bigint, {RECORD_SCHEMA}, ingested_at timestamp_ntz"
    )
    folder = warehouse.folder("bronze/transactions_json")
    return LoadTable(
        warehouse.spark, folder, {ROWS: row_schema, REJECTS: REJECTED_LINES_SCHEMA}
    )


def load_json_files(files: FileSet, warehouse: Warehouse) -> LoadTable:
    """Append new JSON Lines files, routing malformed lines to `REJECTS` with their raw text."""
    return load_lines(files, parse_json, get_json_table(warehouse))


def load_dialect_files(
    files: FileSet, warehouse: Warehouse, defaults: Mapping[str, str] = PLAIN_DIALECT
) -> LoadTable:
    """Append new customer files in one pass, parsing each with its declared dialect or falling back to `defaults`.

    A file that cannot be decoded is rejected as a whole, with no line number.
    """

    def parse(new_files: FileSet) -> DataFrame:
        lines, undecodable_files = decode_with_declared_charset(
            new_files, dict(defaults)
        )
        parsed_lines = parse_lines(lines, DIALECT_CUSTOMERS, dialect=declared_dialect())
        return union_by_name(
            [parsed_lines, undecodable_files.withColumn("reason", lit("bad_dialect"))]
        )

    return load_lines(files, parse, bronze_table(warehouse, DIALECT_CUSTOMERS))


def load_json(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Load staged JSON transactions, flattened to the same fields as the XML transactions."""
    return load_json_files(
        get_staged_files(spark, folder, JSON), Warehouse(spark, output_root)
    ).read()


def load_csv_dialects(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    field_sep: str = ",",
    quote_char: str = '"',
    charset: str = "UTF-8",
) -> DataFrame:
    """Load customer files with different delimiters, quote characters and encodings into one Bronze table.

    The options are defaults for settings that a file does not declare. Unpacked files have no dialect metadata,
    so they always use these defaults.
    """
    files = get_staged_files(spark, folder, DIALECTS)
    defaults = {"field_sep": field_sep, "quote_char": quote_char, "charset": charset}
    return load_dialect_files(files, Warehouse(spark, output_root), defaults).read()
