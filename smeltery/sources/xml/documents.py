"""Validate XML files and classify them as loaded, recovered or quarantined.

A file is valid if it is well-formed XML, except that multiple top-level elements are allowed.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnull,
    lit,
    regexp_extract,
    rtrim,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.operators.expand import limit_arrow_batch_size
from smeltery.operators.relational import union_by_name
from smeltery.operators.sizing import spread
from smeltery.sources.stage import FileSet, LooseFiles
from smeltery.sources.xml.parsing import split_document, find_first_parse_error
from smeltery.storage.scratch import materialize

PART_BYTES = 2**19

LOADED = "loaded"
RECOVERED = "recovered"
QUARANTINED = "quarantined"

_TAG_BATCH_SIZE = 1024


def xml_parse_error(text: Column) -> Column:
    """Return the parse error and its location, or null if the text parses. Null input is treated as empty text."""

    @arrow_udf("string")
    def xml_fault(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_first_parse_error(data.as_py() or b"") for data in texts], pa.string()
        )

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and parse every file twice.
    return xml_fault.asNondeterministic()(text.cast("binary"))


def strip_envelope(text: Column) -> Column:
    """Strip banners and footers, keeping the text from the first `<` to the last `>`, or '' if there is none."""
    return regexp_extract(text, r"(?s)\A[^<]*+(<.*>)", 1)


def classify_files(files_df: DataFrame, rescue: bool = True) -> DataFrame:
    """Validate each file's `content` and add `fault` (the parse error), `outcome` and `src` (the text to load).

    With `rescue`, a file that parses after stripping its envelope is recovered. No other repairs are attempted.
    """
    limit_arrow_batch_size(files_df)
    content = col("content")
    error_columns = {"fault": xml_parse_error(content)}
    outcome = when(isnull("fault"), LOADED)
    src = when(isnull("fault"), content)
    if rescue:
        has_envelope = ~(
            content.startswith("<") & rtrim(content, lit(" \t\r\n")).endswith(">")
        )
        error_columns["cut_fault"] = xml_parse_error(
            when(has_envelope, strip_envelope(content))
        )
        outcome = outcome.when(isnull("cut_fault"), RECOVERED)
        src = src.when(isnull("cut_fault"), strip_envelope(content))
    result_columns = {"outcome": outcome.otherwise(QUARANTINED), "src": src}
    return (
        spread(files_df, "file_name")
        .withColumns(error_columns)
        .withColumns(result_columns)
        .drop("cut_fault")
    )


def select_valid_documents(classified_df: DataFrame) -> DataFrame:
    """Select loaded and recovered files as documents: `src`, `file_name` and `ingested_at` (the arrival time)."""
    valid_df = classified_df.where(col("outcome") != QUARANTINED)
    return valid_df.select("src", "file_name", col("landed_at").alias("ingested_at"))


def select_quarantined_files(classified_df: DataFrame) -> DataFrame:
    """Select quarantined files: `file_name`, `content`, `fault` and `ingested_at` (the arrival time)."""
    quarantined_df = classified_df.where(col("outcome") == QUARANTINED)
    return quarantined_df.select(
        "file_name", "content", "fault", col("landed_at").alias("ingested_at")
    )


def read_valid_documents(files: FileSet) -> DataFrame:
    """Read the valid documents from files of any size. See `select_valid_documents`."""
    within_limit, oversized = files.by_size()
    return union_oversized_documents(
        select_valid_documents(classify_files(within_limit.whole())), oversized
    )


def find_unrecoverable_files(files: FileSet) -> DataFrame:
    """Validate files of any size and return those to quarantine. See `select_quarantined_files`."""
    within_limit, oversized = files.by_size()
    if oversized:
        split_oversized_files(oversized)
    return select_quarantined_files(classify_files(within_limit.whole()))


def union_oversized_documents(
    documents: DataFrame, oversized: LooseFiles | None
) -> DataFrame:
    """Union `documents` with the documents split from any oversized files."""
    return (
        union_by_name([documents, split_oversized_files(oversized)])
        if oversized
        else documents
    )


def split_oversized_files(oversized: LooseFiles) -> DataFrame:
    """Split oversized files into small documents, with the `context` needed to yield the same rows as the whole file.

    XML must be parsed sequentially, so a single task streams each file and holds one document in memory at a time.
    An unrecoverable file fails the job, because its content is too large to store in quarantine.
    """
    schema = StructType.fromDDL(
        "file_name string, ingested_at timestamp_ntz, src string, positions map<string, bigint>, continued boolean, "
        "element bigint, outline string"
    )
    arrow_schema = to_arrow_schema(schema)
    part_bytes = PART_BYTES

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_key, file_rows in groupby(rows, itemgetter("file_name", "landed_at")):
            chunks = iter(
                lambda rest=file_rows: b"".join(
                    row["piece"] for row in islice(rest, _TAG_BATCH_SIZE)
                ),
                b"",
            )
            try:
                for part in split_document(chunks, part_bytes):
                    yield pa.RecordBatch.from_pylist(
                        [dict(zip(arrow_schema.names, (*file_key, *part)))],
                        arrow_schema,
                    )
            except ValueError as error:
                raise ValueError(
                    f"{file_key[0]} is malformed and too large to be quarantined: {error}"
                ) from None

    sorted_df = (
        oversized.pieces(">")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "piece_no")
    )
    parts_df = materialize(sorted_df.mapInArrow(split_files, schema))
    outlines_df = materialize(
        parts_df.where("outline IS NOT NULL").select("file_name", "element", "outline")
    )
    context = to_json(struct("positions", "continued", "outline")).alias("context")
    joined_df = parts_df.drop("outline").join(
        outlines_df, ["file_name", "element"], "left"
    )
    return joined_df.select("src", "file_name", "ingested_at", context)
