"""Diagnosis, record recovery and repair for malformed XML files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    split,
    when,
)

from smeltery.operators.expand import expand_documents
from smeltery.plans.bronze.loading import load_documents
from smeltery.sources.records import parse_numeric_fields
from smeltery.sources.stage import XML, PackedFiles, get_staged_files
from smeltery.sources.xml.documents import (
    RECOVERED,
    find_unrecoverable_files,
    xml_parse_error,
    strip_envelope,
    classify_files,
)
from smeltery.sources.xml.extraction import sales_records
from smeltery.sources.xml.layout import RECORD_FIELDS, RECORD_TAGS, get_parent_tags
from smeltery.sources.xml.mending import (
    BARE_AMPERSAND,
    BEFORE_RECORD,
    COMMENT,
    LEADING_RECORD,
    mend_records,
)
from smeltery.sources.xml.parsing import PathExtractor, fragment_values
from smeltery.storage.warehouse import Warehouse

ADVICE_BY_FAULT = {
    "empty": "The file has no content",
    "no_markup": "The file holds plain text instead of XML",
    "envelope": "Remove the text before or after the markup",
    "bare_ampersand": "Write each literal & as &amp;",
    "structure": "Tags are unclosed, mismatched, invalid or cut off",
}
SALVAGED_FIELDS = ("trans_id", "order_id", "customer_id", "sku", "currency", "amount")


def diagnose_xml_files(files: DataFrame) -> DataFrame:
    """Return the error category (`fault`) and a message with line and column (`detail`) for each malformed file."""
    content = col("content")
    markup = strip_envelope(content)
    failed = (
        classify_files(files)
        .filter("fault IS NOT NULL")
        .withColumnRenamed("fault", "message")
    )
    reparsed = failed.withColumn(
        "once_escaped", xml_parse_error(regexp_replace(markup, BARE_AMPERSAND, "&amp;"))
    )
    fault = (
        when(content.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(markup == "", "no_markup")
        .when(col("outcome") == RECOVERED, "envelope")
        .when(isnull("once_escaped"), "bare_ampersand")
        .otherwise("structure")
    )
    advice = map_from_arrays(
        lit(list(ADVICE_BY_FAULT)), lit(list(ADVICE_BY_FAULT.values()))
    )[col("fault")]
    return reparsed.withColumn("fault", fault).select(
        "file_name",
        "fault",
        length(content).cast("bigint").alias("n_chars"),
        concat(advice, lit(". The parser reports: "), "message").alias("detail"),
    )


def salvage_records(quarantined_files: DataFrame) -> DataFrame:
    """Extract the individually well-formed records from quarantined files, numbered within each file.

    The content is split before each record's start tag, so a malformed record cannot affect the next one.
    """
    without_comments = regexp_replace("content", COMMENT, "$1")
    fragments = posexplode(split(without_comments, BEFORE_RECORD)).alias(
        "position", "piece"
    )
    candidates = (
        quarantined_files.select("file_name", fragments)
        .withColumn("piece", regexp_extract("piece", LEADING_RECORD, 0))
        .filter("piece <> ''")
    )
    read_fields = partial(
        fragment_values,
        fields=PathExtractor(RECORD_FIELDS[field] for field in SALVAGED_FIELDS),
    )
    records = expand_documents(
        candidates,
        "piece",
        read_fields,
        ", ".join(f"{f} string" for f in SALVAGED_FIELDS),
    )
    record_no = row_number().over(Window.partitionBy("file_name").orderBy("position"))
    return parse_numeric_fields(
        records.select("file_name", record_no.alias("record_no"), *SALVAGED_FIELDS)
    )


def repair_xml_files(quarantined_files: DataFrame) -> DataFrame:
    """Repair quarantined files, returning the new `src`, `tags_closed`, `value_dropped` and any remaining `fault`."""
    repaired = expand_documents(
        quarantined_files.select("file_name", "ingested_at", "content"),
        "content",
        partial(
            mend_records,
            parents=get_parent_tags(),
            record_tags=RECORD_TAGS,
            fields=PathExtractor(RECORD_FIELDS.values()),
        ),
        "src string, tags_closed int, value_dropped boolean",
    )
    return repaired.withColumn("fault", xml_parse_error(col("src")))


def xml_fault_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Report why each XML file failed to load so that its sender can fix the export."""
    return diagnose_xml_files(get_staged_files(spark, folder, XML).whole())


def xml_salvage_records(spark: SparkSession, folder: str) -> DataFrame:
    """List the well-formed sales records in quarantined XML files to show how much revenue was not loaded."""
    return salvage_records(_get_quarantined_files(spark, folder))


def xml_repair_unclosed_tags(
    spark: SparkSession,
    folder: str,
    output_root: str | None = None,
    accept: bool = False,
) -> DataFrame:
    """Repair quarantined XML files and return their sales records, including those that were malformed.

    Repairs are heuristic, so the repaired documents are stored for review. With `accept`, each is also loaded once
    into the Bronze transactions table, under its original file name with a `.repaired` suffix.
    """
    warehouse = Warehouse(spark, output_root)
    repairs = warehouse.store(
        "quarantine/xml_repairs",
        repair_xml_files(_get_quarantined_files(spark, folder)),
    )
    repaired = repairs.filter("fault IS NULL").drop("fault")
    if accept:
        files = repaired.selectExpr(
            "file_name || '.repaired' AS file_name",
            "ingested_at AS landed_at",
            "src AS content",
        )
        load_documents(PackedFiles(files), warehouse)
    return sales_records(repaired)


def _get_quarantined_files(spark: SparkSession, folder: str) -> DataFrame:
    return find_unrecoverable_files(get_staged_files(spark, folder, XML))
