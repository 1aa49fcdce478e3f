"""Expand each document in a DataFrame into rows with a Python generator, using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 4096
BYTES_PER_BATCH = 4 * 2**20


def limit_arrow_batch_size(documents: DataFrame) -> None:
    """Cap the Arrow batches sent to Python at about `BYTES_PER_BATCH`, rather than thousands of documents.

    Spark exposes this limit only as a session config that is read at execution time, so it is not restored afterwards.
    """
    spark = documents.sparkSession
    if spark._jconf.arrowMaxBytesPerBatch() > BYTES_PER_BATCH:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)


def expand_documents(
    documents: DataFrame,
    text_col: str,
    generate_rows: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Replace `text_col` with the rows that `generate_rows` yields for its UTF-8 bytes.

    If present, the `context` column (the document's location in its file) is also passed to `generate_rows`. All
    other columns are repeated on each output row. Output is emitted in small batches regardless of document size.
    """
    limit_arrow_batch_size(documents)
    input_cols = [text_col, "context"] if "context" in documents.columns else [text_col]
    passthrough_df = documents.drop(*input_cols)
    added_schema = StructType.fromDDL(schema)
    added_types = to_arrow_schema(added_schema).types
    output_schema = StructType(passthrough_df.schema.fields + added_schema.fields)

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough, inputs = batch.columns[: -len(input_cols)], zip(
                *batch.columns[-len(input_cols) :]
            )
            generators = (
                generate_rows(*(value.as_py() for value in values)) for values in inputs
            )
            rows = (
                (parent_index, *row)
                for parent_index, generated in enumerate(generators)
                for row in generated
            )
            while chunk := list(islice(rows, ROWS_PER_BATCH)):
                parent_indices, *values = zip(*chunk)
                repeated = [
                    column.take(pa.array(parent_indices)) for column in passthrough
                ]
                generated = [
                    pa.array(column, data_type)
                    for column, data_type in zip(values, added_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    repeated + generated, names=output_schema.names
                )

    return documents.select(
        *passthrough_df.columns, col(text_col).cast("binary"), *input_cols[1:]
    ).mapInArrow(expand, output_schema)
