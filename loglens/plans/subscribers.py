"""Jobs on sign-up submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import addresses
from loglens.plans._io import table


def validate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submission flagged under the strict and the loose address rule."""
    return addresses.validate_addresses(table(spark, tables_dir, "subscribers"), keep=["signup_id"])


def register_subscribers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append strictly valid submissions to the subscriber list; return the rows of this run.

    The list is the folder ``out_dir``, by default ``subscriber-list`` in the session's warehouse.
    """
    accepted = addresses.accepted_subscribers(table(spark, tables_dir, "subscribers"))
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    addresses.append_subscribers(accepted, out_dir or f"{warehouse.rstrip('/')}/subscriber-list")
    return accepted
