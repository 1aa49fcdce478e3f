"""Utilities for inspecting any file system accessible through the session's Hadoop configuration."""

import re

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

# Matches the output of Hadoop's `FileStatus.toString()` for a file.
_FILE_STATUS_PATTERN = (
    r"(?s)\{path=(.*); isDirectory=false; length=(\d+).*?; modification_time=(-?\d+)"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(_base_names(spark, paths))


def files_under(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the files in a directory with their `path`, `size_bytes` and `modified_ms`.

    Unlike Spark's readers, this includes empty and hidden files. The listing stays entirely in the JVM.
    """
    jvm = spark._jvm
    buffer = getattr(jvm, "scala.collection.mutable.StringBuilder")()
    jvm.org.apache.spark.deploy.SparkHadoopUtil.get().listLeafStatuses(
        *get_fs_and_path(spark, directory)
    ).addString(buffer, "\0")
    statuses = getattr(jvm, "scala.Predef").genericWrapArray(
        jvm.java.util.regex.Pattern.compile("\0").split(buffer)
    )
    status_dataset = spark._jsparkSession.createDataset(
        statuses.toSeq(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    fields = {"path": "string", "size_bytes": "bigint", "modified_ms": "bigint"}
    columns = [
        regexp_extract("value", _FILE_STATUS_PATTERN, group).cast(data_type).alias(name)
        for group, (name, data_type) in enumerate(fields.items(), start=1)
    ]
    return DataFrame(status_dataset.toDF(), spark).filter("value <> ''").select(columns)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path of an existing file or directory, without the URI scheme and host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is nothing at {path}")
    return fs.makeQualified(hadoop_path).toUri().getPath()


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """Return a directory's local OS path, or None if `path` is not a directory or is only accessible via Hadoop."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return (
        uri.getPath()
        if uri.getScheme() == "file" and fs.isDirectory(hadoop_path)
        else None
    )


def hides_checksum_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system writes `.crc` sidecar files and omits them from listings."""
    fs, _ = get_fs_and_path(spark, path)
    return is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )


def total_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def modified_ms(spark: SparkSession, path: str) -> int:
    """Return the file's modification time in epoch milliseconds."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _base_names(spark: SparkSession, paths: JavaObject) -> list[str]:
    """Return the base name of each path in a Java array, fetched in bulk to avoid a Py4J call per element."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in joined.split("\0") if path]
