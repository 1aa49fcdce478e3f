"""Schema alignment, union and filter helpers for feeds. None of these triggers a shuffle."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.functions.text import trim_or_default


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of literals. Using Arrow embeds the data in the plan and avoids Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def conform_to_schema(
    df: DataFrame, schema: StructType, **defaults: object
) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns get their default, or null if there is none."""
    columns = {name: lit(defaults.get(name)) for name in schema.names} | {
        name: col(name) for name in df.columns
    }
    return df.select(
        [columns[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null. Empty-string keys are kept."""
    return df.where(col(key).isNotNull())


def fill_blanks(df: DataFrame, placeholders: Mapping[str, str]) -> DataFrame:
    """Trim the given columns and replace blank values with each column's placeholder."""
    return df.withColumns(
        {
            name: trim_or_default(name, placeholder)
            for name, placeholder in placeholders.items()
        }
    )


def is_header_row(columns: Sequence[str]) -> Column:
    """Return true if any column's value equals its name, which indicates a header line loaded as data."""
    return any_of(col(name).eqNullSafe(name) for name in columns)
