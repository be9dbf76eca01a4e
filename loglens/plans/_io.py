"""Shared plumbing of the jobs: table reads and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.session import scratch_path
from loglens.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def out_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)
