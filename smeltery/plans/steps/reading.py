"""Steps that read staged files without loading them into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, btrim, col, lit

from smeltery.functions.delimited import field_at
from smeltery.operators.relational import literal_rows, union_by_name
from smeltery.plans.bronze.loading import route_lines
from smeltery.sources.csv_lines import split_data_lines, parse_csv
from smeltery.sources.feeds import CSV_FEEDS, PAYMENTS, Feed
from smeltery.sources.raw import read_raw
from smeltery.sources.stage import CSV, XML, FileKind, get_staged_files
from smeltery.sources.xml.documents import classify_files, select_valid_documents


def load_named_files(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read lines from only the named CSV files, defaulting to files resent under an already loaded name."""
    if names is None:
        file_names_df = union_by_name(
            read_raw(spark, folder, feed).select("file_name") for feed in CSV_FEEDS
        ).distinct()
    else:
        file_names_df = literal_rows(
            spark, [(name,) for name in names], "file_name string"
        )
    return (
        get_staged_files(spark, folder, CSV)
        .named(file_names_df)
        .lines()
        .select("file_name", "line_no", "line_text")
    )


def load_csv(spark: SparkSession, folder: str, width: int = 7) -> DataFrame:
    """Split well-formed CSV data lines into `width` numbered columns, including files that match no known feed."""
    field_columns = [
        field_at("fields", position).alias(f"field_{position + 1}")
        for position in range(width)
    ]
    lines_df = split_data_lines(get_staged_files(spark, folder, CSV).lines()).filter(
        "fields IS NOT NULL"
    )
    return lines_df.select(
        "file_name", "line_no", array_size("fields").alias("n_fields"), *field_columns
    )


def load_xml(spark: SparkSession, folder: str) -> DataFrame:
    """Read the XML files that parse without repair, one document per row."""
    return select_valid_documents(
        classify_files(get_staged_files(spark, folder, XML).whole(), rescue=False)
    )


def load_whole_text(
    spark: SparkSession, folder: str, kind: FileKind = XML, trim: bool = True
) -> DataFrame:
    """Read each file as a single unparsed string, trimming surrounding whitespace by default."""
    content = btrim("content", lit(" \t\r\n")) if trim else col("content")
    return (
        get_staged_files(spark, folder, kind)
        .whole()
        .select("file_name", content.alias("content"))
    )


def load_lineage(spark: SparkSession, folder: str, feed: Feed = PAYMENTS) -> DataFrame:
    """Return the lineage of a feed's data lines: key, source file, line number, ingestion time and target section."""
    lines_df = parse_csv(
        get_staged_files(spark, folder, CSV).ending_in(feed.endings), feed
    )
    return route_lines(lines_df).select(
        feed.fields[0], "file_name", "line_no", "ingested_at", "section"
    )
