"""Helpers for applying Python functions to partitions and groups in bounded-size Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.ragged import batch_bounds

CHUNK_SIZE = 2 * 2**20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks of about `size` bytes or list elements.

    Size is measured on `column`, or on its first field if it is a struct.
    """
    for batch in batches:
        values = (
            batch[column].field(0)
            if pa.types.is_struct(batch[column].type)
            else batch[column]
        )
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, stop in batch_bounds(lengths.fill_null(0).to_numpy(), size):
            yield batch.slice(start, stop - start)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Map each chunk of rows to the columns returned by `func`. Chunks are sized by the `text` column."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", size):
            yield pa.record_batch(list(func(chunk)), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def add_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns that `func` computes from `input_col`, replacing existing columns with the same names."""
    added_schema = StructType.fromDDL(schema)
    # Use positional aliases, because Arrow functions do not support duplicate column names or names with dots.
    aliased_df = df.toDF(*[f"_{position}" for position in range(len(df.columns))])
    names = dict(zip(aliased_df.columns, df.columns))
    passthrough = [
        alias for alias, name in names.items() if name.lower() not in added_schema.names
    ]
    input_alias = aliased_df.columns[df.columns.index(input_col)]
    output_schema = StructType(
        [*(aliased_df.schema[alias] for alias in passthrough), *added_schema]
    )
    fields = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, input_alias, size):
            computed = pa.record_batch(list(func(chunk[input_alias])), schema=fields)
            yield pa.record_batch(
                [*chunk.select(passthrough).columns, *computed.columns],
                names=[*passthrough, *fields.names],
            )

    return aliased_df.mapInArrow(process_partition, output_schema).toDF(
        *[names[alias] for alias in passthrough], *added_schema.names
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[Iterator[dict]], Iterable[tuple]],
    schema: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Stream the sorted rows of each group through `func`, which yields output rows.

    Unlike `applyInArrow`, this never buffers a whole group, and the per-group overhead is negligible. List values
    must not be null and are passed as NumPy arrays.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, batch_rows)
            for batch in batches
            for start in range(0, len(batch), batch_rows)
        )
        records = (record for chunk in chunks for record in _as_dicts(chunk))
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in func(group)
        )
        while output_rows := list(islice(results, batch_rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=output_schema
            )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _as_dicts(batch: pa.RecordBatch) -> Iterator[dict]:
    def column_to_list(column: pa.Array) -> list:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        return np.split(
            np.array(column.flatten()), np.cumsum(column.value_lengths())[:-1]
        )

    names = batch.schema.names
    return (dict(zip(names, row)) for row in zip(*map(column_to_list, batch.columns)))
