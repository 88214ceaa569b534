"""Batch and stream scans of the landed tables, plus plain-text sources and sinks."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linecraft.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed table with its explicit schema.

    Parquet keeps filters and column pruning at the scan, so downstream jobs
    only pay for the columns they use.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing at that path; any other fault is raised."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail if any of the paths holds a table, before a job writes the first of them."""
    for path in paths:
        if read_if_exists(spark, path) is not None:
            raise FileExistsError(f"{path} exists already; nothing was written")


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a landed table as a stream of appended Parquet files.

    The stream takes ``<name>.parquet``, as one file or as a folder of part
    files, and files or folders such as ``<name>-00042.parquet`` that a loader
    drops beside it.  The schema is fixed up front, as a streaming source requires.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(folder, f"{name}{{.parquet,-*.parquet}}"))


def read_lines(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """Scan text files, one row per line, empty lines included.

    With ``with_position`` the rows also carry ``file_name``,
    ``file_block_start`` and ``pos`` (a per-scan increasing id) so that a
    global line order can be rebuilt without a single-partition window.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_position:
        df = df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("file_block_start"),
            F.monotonically_increasing_id().alias("pos"),
            "line",
        )
    return df


def from_values(
    spark: SparkSession, values: Iterable[str], partitions: int = 4, name: str = "word"
) -> DataFrame:
    """Turn a small in-memory list into a partitioned one-column table, keeping duplicates."""
    schema = StructType([StructField(name, StringType(), True)])
    return spark.createDataFrame([(v,) for v in values], schema).repartition(partitions)


def write_lines(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one string column as a folder of text files, one line per row.

    Fails without writing when ``path`` already exists, so an earlier export
    is never overwritten by accident.
    """
    if column is None:
        if len(df.columns) != 1:
            raise ValueError("write_lines needs a one-column DataFrame or a column name")
        column = df.columns[0]
    df.select(F.col(column).cast("string")).write.mode("errorifexists").text(path)
