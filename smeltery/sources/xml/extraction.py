"""Flatten valid XML documents (`src`, `file_name`, `ingested_at`) into rows without a shuffle.

Source systems either wrap multiple records in one top-level element or send the record itself at the top level, so
every field is looked up at both levels. A missing element yields null and an empty one yields ''.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode

from smeltery.operators.expand import expand_documents
from smeltery.sources.records import record_columns, parse_numeric_fields, with_origin
from smeltery.sources.xml.layout import (
    BATCH_FIELDS,
    ITEM_FIELDS,
    ITEM_PATH,
    RECORD_FIELDS,
    RECORD_TAGS,
)
from smeltery.sources.xml.parsing import PathExtractor, child_rows

POSITION_COLUMNS = ("record_tag", "record_pos")
RECORD_LOCATION_COLUMNS = ("file_name", *POSITION_COLUMNS)
_TOP_LEVEL_RECORD = ""


def extract_child_elements(
    documents: DataFrame, paths: Mapping[str, str] = RECORD_FIELDS
) -> DataFrame:
    """Return one row per child of each top-level element, regardless of tag.

    Each row has the `RECORD_LOCATION_COLUMNS` and two structs with the text at the named `paths`: `own`, relative
    to the child, and `top`, relative to the top-level element.
    """
    return _extract_elements(documents, paths).filter(
        col("record_tag") != _TOP_LEVEL_RECORD
    )


def extract_record_elements(
    documents: DataFrame, with_items: bool = False
) -> DataFrame:
    """Return exactly one row per sales record, in the same format as `extract_child_elements`.

    A record is a child with one of the `RECORD_TAGS` or, failing that, a top-level element that contains record
    fields directly. The latter has the tag '' and no `own` values.
    """
    elements_df = _extract_elements(documents, RECORD_FIELDS, with_items)
    return elements_df.filter(col("record_tag").isin(*RECORD_TAGS, _TOP_LEVEL_RECORD))


def resolve_fields() -> dict[str, Column]:
    """Coalesce each field's `own` and `top` values. Only nulls trigger the fallback; empty strings are kept."""
    sources = {field: [f"own.{field}", f"top.{field}"] for field in RECORD_FIELDS}
    sources["last_name"].insert(0, sources.pop("misspelt_last_name")[0])
    for field in BATCH_FIELDS:
        sources[field].reverse()
    return {field: coalesce(*candidates) for field, candidates in sources.items()}


def extract_child_fields(documents: DataFrame) -> DataFrame:
    """Return each child element's location and its fields as strings. A top-level record repeats once per child."""
    return extract_child_elements(documents).select(
        *RECORD_LOCATION_COLUMNS, *record_columns(resolve_fields()), "ingested_at"
    )


def child_records(documents: DataFrame) -> DataFrame:
    """Return the rows of `extract_child_fields` with numeric fields parsed."""
    return parse_numeric_fields(extract_child_fields(documents))


def sales_records(documents: DataFrame, with_items: bool = False) -> DataFrame:
    """Return one flat row per sales record with its location, its fields and the documents' passthrough columns.

    `with_items` adds an `items` array with the fields of every line item as strings.
    """
    passthrough = documents.drop("src", "context", "file_name").columns + (
        ["items"] if with_items else []
    )
    records_df = extract_record_elements(documents, with_items)
    return parse_numeric_fields(
        records_df.select(
            *RECORD_LOCATION_COLUMNS, *record_columns(resolve_fields()), *passthrough
        )
    )


def with_record_origin(records_df: DataFrame) -> DataFrame:
    """Add the `origin` that cleaning needs, using the record location so generated IDs are stable across rebuilds."""
    return with_origin(records_df, lit("xml"), *RECORD_LOCATION_COLUMNS)


def extract_line_items(documents: DataFrame) -> DataFrame:
    """Explode sales records into one row per line item and compute its `line_amount`."""
    fields = resolve_fields()
    items_df = extract_record_elements(documents, with_items=True).select(
        *RECORD_LOCATION_COLUMNS,
        fields["trans_id"].alias("trans_id"),
        fields["order_id"].alias("order_id"),
        posexplode("items").alias("item_index", "item"),
    )
    numbered_df = items_df.select(
        *RECORD_LOCATION_COLUMNS,
        (col("item_index") + 1).alias("item_no"),
        "trans_id",
        "order_id",
        "item.*",
    )
    return parse_numeric_fields(numbered_df).withColumn(
        "line_amount", col("quantity") * col("unit_price")
    )


def _extract_elements(
    documents: DataFrame, paths: Mapping[str, str], with_items: bool = False
) -> DataFrame:
    generate_rows = partial(
        child_rows,
        record_tags=RECORD_TAGS,
        fields=PathExtractor(paths.values()),
        item_path=ITEM_PATH,
        item_fields=PathExtractor(ITEM_FIELDS.values()) if with_items else None,
    )
    record_ddl, item_ddl = (
        ", ".join(f"`{field}`: string" for field in fields)
        for fields in (paths, ITEM_FIELDS)
    )
    values_ddl = f"own struct<{record_ddl}>, top struct<{record_ddl}>, items array<struct<{item_ddl}>>"
    return expand_documents(
        documents,
        "src",
        generate_rows,
        f"record_tag string, record_pos int, {values_ddl}",
    )
