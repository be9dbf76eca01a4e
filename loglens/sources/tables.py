"""Parquet tables under a folder, read with declared schemas.

A table is ``<folder>/<name>.parquet``: a single file or a folder of part files.
Batch reads project declared columns so scans prune to what a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A batch read of one table, columns in declared order and types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLES.get(name)
    return _conform(df, schema) if schema is not None else df


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: new part files arrive as new micro-batches.

    A single-file table is streamed by watching its folder with a name filter.
    """
    schema = TABLES[name]
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path) or not _is_folder(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return _conform(reader.parquet(path), schema)


def _status(spark: SparkSession, path: str):
    """The file status of a path in any store that Spark reads, or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def _is_folder(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()
