"""Jobs that profile traffic and draw from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import parsing, profile, sampling
from loglens.operators.ordering import blocked_running_sum
from loglens.plans._io import table


def value_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of each request field of the labelled log."""
    return profile.value_pools(table(spark, tables_dir, "labelled_requests"))


def method_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each method's share of the labelled log's rows."""
    return profile.method_shares(table(spark, tables_dir, "labelled_requests"))


def log_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size range and latest time of the labelled log."""
    return profile.log_bounds(table(spark, tables_dir, "labelled_requests"))


def traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass profile of the raw log's usable requests."""
    return profile.traffic_profile(parsing.parsed_requests(table(spark, tables_dir, "log_lines")))


def sample_from_pool(spark: SparkSession, tables_dir: str, field: str = "path", n: int = 10000,
                     seed: int = 42, weighted: bool = False) -> DataFrame:
    """``n`` reproducible draws from one field's pool of the labelled log."""
    return sampling.sample_from_pool(table(spark, tables_dir, "labelled_requests"), field, n, seed, weighted)


# Start of the stand-in clock of running_clock (UTC).
CLOCK_START = "2026-03-02T00:00:00Z"


def running_clock(spark: SparkSession, tables_dir: str, block_size: int = 1 << 20) -> DataFrame:
    """Per source, a clock that advances by each line's gap, in line order.

    The gap is a stand-in derived from the line id (100 + line_id mod 401 ms).
    Blocks of line ids split a hot source across tasks.
    """
    lines = table(spark, tables_dir, "log_lines").select(
        "line_id", "source", (F.lit(100) + F.pmod(F.col("line_id"), F.lit(401))).cast("bigint").alias("gap_ms"))
    summed = blocked_running_sum(lines, ["source"], "line_id", "gap_ms", "elapsed_ms", block_size)
    start = F.lit(CLOCK_START).cast("timestamp")
    clock = F.timestamp_micros(F.unix_micros(start) + F.col("elapsed_ms") * 1000)
    return summed.select("line_id", "source", "gap_ms", clock.alias("clock"))
