"""Steps that parse XML files and extract their fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from smeltery.operators.expand import limit_arrow_batch_size
from smeltery.plans.silver.documents import read_staged_documents
from smeltery.sources.stage import XML, get_staged_files
from smeltery.sources.xml.documents import (
    xml_parse_error,
    strip_envelope,
    classify_files,
)
from smeltery.sources.xml.extraction import (
    RECORD_LOCATION_COLUMNS,
    extract_child_elements,
    extract_record_elements,
    resolve_fields,
)
from smeltery.sources.xml.layout import RECORD_FIELDS


def xml_try_parse(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Parse each XML file, returning a `fault` instead of `src` for malformed files.

    If `strict`, a malformed file fails the job instead.
    """
    parsed_df = classify_files(
        get_staged_files(spark, folder, XML).whole(), rescue=False
    ).select("file_name", "src", "fault")
    return (
        parsed_df.filter(
            "assert_true(fault IS NULL, file_name || ': ' || fault) IS NULL"
        )
        if strict
        else parsed_df
    )


def xml_strip_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Strip the envelope from each XML file and keep the well-formed documents."""
    stripped_df = (
        get_staged_files(spark, folder, XML)
        .whole()
        .select("file_name", strip_envelope(col("content")).alias("src"))
    )
    limit_arrow_batch_size(stripped_df)
    return stripped_df.filter(xml_parse_error(col("src")).isNull())


def flatten_children(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per child of each top-level element, regardless of tag."""
    return extract_child_elements(read_staged_documents(spark, folder)).select(
        *RECORD_LOCATION_COLUMNS
    )


def xml_extract_paths(
    spark: SparkSession, folder: str, paths: Sequence[str] | None = None
) -> DataFrame:
    """Extract the raw text at each field's path under each child element, before any fallback or parsing.

    Custom `paths`, such as `Order/Customer/LoyaltyCard` or `@id`, produce columns named after the path.
    """
    field_paths = {path: path for path in paths} if paths else RECORD_FIELDS
    return extract_child_elements(
        read_staged_documents(spark, folder), field_paths
    ).select(*RECORD_LOCATION_COLUMNS, "own.*")


def xml_extract_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's raw unit price and its currency attribute."""
    return _select_resolved_fields(spark, folder, "unit_price", "currency").drop(
        "own", "top"
    )


def xml_layout_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's resolved IDs alongside the candidates from the record and its top-level element."""
    fields = ("trans_id", "order_id")
    candidate_columns = {
        f"{scope}_{field}": col(f"{scope}.{field}")
        for field in fields
        for scope in ("own", "top")
    }
    return (
        _select_resolved_fields(spark, folder, *fields)
        .withColumns(candidate_columns)
        .drop("own", "top")
    )


def xml_tag_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each record's last name and flag whether it came from the misspelled tag that some senders use."""
    names_df = _select_resolved_fields(spark, folder, "last_name").withColumn(
        "misspelt_tag", isnotnull("own.misspelt_last_name")
    )
    return names_df.drop("own", "top")


def _select_resolved_fields(
    spark: SparkSession, folder: str, *fields: str
) -> DataFrame:
    resolved_columns = resolve_fields()
    records_df = extract_record_elements(read_staged_documents(spark, folder))
    return records_df.select(
        *RECORD_LOCATION_COLUMNS,
        *[resolved_columns[field].alias(field) for field in fields],
        "own",
        "top",
    )
