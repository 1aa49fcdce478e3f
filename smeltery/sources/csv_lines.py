"""Parse CSV files into rows, mapping fields by position."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from smeltery.functions.charsets import CHARSETS, decode
from smeltery.functions.delimited import Dialect, field_at
from smeltery.functions.numbers import parse_number
from smeltery.functions.text import is_blank
from smeltery.operators.relational import union_by_name
from smeltery.sources.feeds import Feed
from smeltery.sources.stage import FileSet, LooseFiles, PackedFiles, decode_as_lines


def split_data_lines(lines_df: DataFrame, dialect: Dialect | None = None) -> DataFrame:
    """Skip each file's header and split the remaining lines into `fields`, which is null for malformed lines."""
    return lines_df.filter("line_no > 1").withColumn(
        "fields", (dialect or Dialect()).split(col("line_text"))
    )


def parse_csv(files: FileSet, feed: Feed, strict: bool = False) -> DataFrame:
    """Parse files with `parse_lines` using the default dialect (commas and double quotes)."""
    return parse_lines(files.lines(), feed, strict)


def parse_lines(
    lines_df: DataFrame,
    feed: Feed,
    strict: bool = False,
    dialect: Dialect | None = None,
) -> DataFrame:
    """Return one row per data line with the feed's fields, source location, raw text and any rejection `reason`.

    Lines with malformed quoting are always rejected. Unless `strict` is set, missing fields and unparseable numbers
    become null and extra fields are ignored.
    """
    text_columns = {
        field: field_at("fields", position)
        for position, field in enumerate(feed.fields)
    }
    numeric_columns = {field: parse_number(col(field)) for field in feed.numbers}
    reason = when(isnull("fields"), "broken_quote")
    if strict:
        reason = reason.when(array_size("fields") != len(feed.fields), "field_count")
        for field, number in numeric_columns.items():
            reason = reason.when(number.isNull() & ~is_blank(field), "bad_number")
    parsed_df = (
        split_data_lines(lines_df, dialect)
        .withColumns(text_columns)
        .withColumns({**numeric_columns, "reason": reason})
    )
    return parsed_df.select(
        *feed.fields, "file_name", "landed_at", "line_no", "line_text", "reason"
    )


def declared_dialect() -> Dialect:
    """Return the dialect that each file declares in `field_sep` and `quote_char`."""
    return Dialect(col("field_sep"), col("quote_char"))


def decode_with_declared_charset(
    files: FileSet, defaults: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Decode binary files into lines using each file's declared `charset`, falling back to `defaults`.

    The second DataFrame holds the name and arrival time of files skipped for an unsupported charset or invalid dialect.
    """
    small_files, oversized_files = files.by_size()
    files_df = small_files.whole().fillna(defaults)
    is_readable = col("charset").isin(*CHARSETS) & declared_dialect().is_valid()
    decoded_df = files_df.filter(is_readable).withColumn(
        "content", decode(col("content"), col("charset"))
    )
    lines_df = PackedFiles(decoded_df).lines()
    if oversized_files:
        default_columns = {name: lit(value) for name, value in defaults.items()}
        chunks_df = (
            _split_utf16_lines(oversized_files)
            if defaults["charset"] == "UTF-16LE"
            else oversized_files.pieces()
        )
        chunks_df = chunks_df.withColumns(default_columns)
        lines_df = union_by_name(
            [
                lines_df,
                decode_as_lines(
                    chunks_df.filter(is_readable), decode(col("piece"), col("charset"))
                ),
            ]
        )
        files_df = union_by_name([files_df, chunks_df.filter("piece_no = 1")])
    return lines_df, files_df.filter(~is_readable).select("file_name", "landed_at")


def _split_utf16_lines(files: LooseFiles) -> DataFrame:
    """Split UTF-16LE files into lines, undoing splits at odd offsets, where the line feed bytes span two characters."""
    cumulative_window = (
        Window.partitionBy("file_name")
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum(octet_length("piece")).over(cumulative_window) - octet_length(
        "piece"
    )
    chunks_df = files.pieces("\n\0").withColumn(
        "opens_line", (offset % 2 == 0).cast("int")
    )
    sorted_chunks = sort_array(collect_list(struct("piece_no", "piece")))["piece"]
    return (
        chunks_df.withColumn("line_no", F.sum("opens_line").over(cumulative_window))
        .groupBy("file_name", "landed_at", "line_no")
        .agg(
            aggregate(
                sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk)
            ).alias("piece")
        )
        .withColumnRenamed("line_no", "piece_no")
    )
