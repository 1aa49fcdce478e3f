"""Jobs that parse staged XML and JSON documents into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from smeltery.operators.expand import expand_documents
from smeltery.operators.relational import union_by_name
from smeltery.plans.bronze.loading import (
    bronze_table,
    load_documents,
    load_by_file_kind,
)
from smeltery.plans.bronze.other_formats import get_json_table, load_json_files
from smeltery.plans.silver.flat import refresh_flat_table
from smeltery.plans.silver.transactions import clean_across_formats
from smeltery.sources.feeds import TRANSACTIONS
from smeltery.sources.records import with_origin
from smeltery.sources.stage import JSON, XML, get_staged_files
from smeltery.sources.xml.documents import read_valid_documents
from smeltery.sources.xml.extraction import (
    POSITION_COLUMNS,
    extract_line_items,
    sales_records,
    with_record_origin,
)
from smeltery.sources.xml.parsing import path_counts
from smeltery.storage.warehouse import Warehouse


def read_staged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staged XML files that are well-formed or recoverable."""
    return read_valid_documents(get_staged_files(spark, folder, XML))


def profile_xml_paths(documents: DataFrame) -> DataFrame:
    """Return the occurrence count, file count and first-seen timestamp of each element and attribute path."""
    counts = expand_documents(documents, "src", path_counts, "path string, n bigint")
    n_files = (
        count_distinct("file_name") if "context" in documents.columns else count("*")
    )
    return counts.groupBy("path").agg(
        F.sum("n").alias("occurrences"),
        n_files.alias("n_files"),
        F.min("ingested_at").alias("first_seen"),
    )


def read_all_format_records(warehouse: Warehouse) -> DataFrame:
    """Union the Bronze XML and JSON sales records for cleaning, tagging each with its `source_format`."""
    records_by_format = {
        XML: with_record_origin(
            sales_records(bronze_table(warehouse, TRANSACTIONS).read())
        ),
        JSON: with_origin(
            get_json_table(warehouse).read(), lit("json"), "file_name", "line_no"
        ),
    }
    return union_by_name(
        df.withColumn("source_format", lit(kind.name))
        for kind, df in records_by_format.items()
    )


def silver_xml_flatten(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Load new XML files into Bronze, then flatten and store all Bronze documents as one row per child element."""
    warehouse = Warehouse(spark, output_root)
    load_documents(get_staged_files(spark, folder, XML), warehouse)
    return refresh_flat_table(warehouse).drop(*POSITION_COLUMNS)


def keep_record_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Extract exactly one row per XML sales record, with its position in the file."""
    return sales_records(read_staged_documents(spark, folder))


def xml_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all line items from each XML sales record (the flattened table keeps only the first)."""
    return extract_line_items(read_staged_documents(spark, folder))


def xml_path_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the paths used in the XML files to detect schema drift and misspelled tags."""
    return profile_xml_paths(read_staged_documents(spark, folder))


def transactions_all_formats(
    spark: SparkSession, folder: str, output_root: str | None = None
) -> DataFrame:
    """Store XML and JSON transactions as one cleaned table, deduplicated across formats."""
    warehouse = Warehouse(spark, output_root)
    load_by_file_kind(folder, warehouse, {XML: load_documents, JSON: load_json_files})
    sales = clean_across_formats(read_all_format_records(warehouse)).drop("id_origin")
    return warehouse.store("silver/transactions_all_formats", sales)
