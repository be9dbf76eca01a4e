"""Jobs that generate labelled training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import parsing, render, synthesis
from loglens.plans._io import out_folder, table
from loglens.schemas import LABELLED_COLUMNS, REQUEST_COLUMNS
from loglens.sources.csv import write_labelled_csv
from loglens.sources.logs import write_log_lines

REPLAY_OFFSET = "+0330"


def _normal_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "labelled_requests").filter(F.col("anomalous") == 0)


def synthesize_traffic(spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """``n`` normal requests continuing after the labelled log."""
    return synthesis.synthesize_traffic(table(spark, tables_dir, "labelled_requests"), n, seed)


def draw_incidents(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    """``k`` incidents drawn from the normal rows of the labelled log."""
    return synthesis.draw_incidents(_normal_pool(spark, tables_dir), k, seed)


def _incidents(spark: SparkSession, tables_dir: str, k: int, seed: int):
    pool = _normal_pool(spark, tables_dir)
    prof = synthesis.incident_profile(pool)
    return prof, synthesis.draw_incidents(pool, k, seed, prof)


def inject_error_spike(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42,
                       repeat_last: bool = False) -> DataFrame:
    prof, inc = _incidents(spark, tables_dir, k, seed)
    return synthesis.inject_error_spike(inc, prof, seed, repeat_last)


def inject_ddos(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42,
                repeat_last: bool = False) -> DataFrame:
    prof, inc = _incidents(spark, tables_dir, k, seed)
    return synthesis.inject_ddos(inc, prof, seed, repeat_last)


def inject_slow_burst(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42,
                      repeat_last: bool = False) -> DataFrame:
    prof, inc = _incidents(spark, tables_dir, k, seed)
    return synthesis.inject_slow_burst(inc, prof, seed, repeat_last)


def inject_size_anomaly(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    prof, inc = _incidents(spark, tables_dir, k, seed)
    return synthesis.inject_size_anomaly(inc, prof, seed)


def inject_false_positive(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    _, inc = _incidents(spark, tables_dir, k, seed)
    return synthesis.inject_false_positive(inc)


def inject_cross_field(spark: SparkSession, tables_dir: str, k: int = 1000, seed: int = 42) -> DataFrame:
    _, inc = _incidents(spark, tables_dir, k, seed)
    return synthesis.inject_cross_field(inc, seed)


def append_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed raw-log requests as normal traffic, united with the labelled incident rows."""
    normal = (parsing.parsed_requests(table(spark, tables_dir, "log_lines"))
              .select(*REQUEST_COLUMNS, F.lit(0).alias("anomalous"),
                      F.lit("not anomalous").alias("category")))
    anomalies = table(spark, tables_dir, "labelled_requests").filter(F.col("anomalous") == 1)
    return synthesis.append_anomalies(normal, anomalies)


def build_training_set(spark: SparkSession, tables_dir: str, n: int = 10000, k: int = 25,
                       seed: int = 42, out_dir: str | None = None, repeat_last: bool = True) -> DataFrame:
    """Seed log -> labelled training log, written as CSV and as log text.

    Writes under ``out_dir``: ``labelled/`` (quoted CSV with header),
    ``normal.log/`` and ``full.log/`` (access-log text in time order) and
    ``replay/`` (the full log without labels, CSV). The generator runs once.
    """
    base = out_folder(spark, out_dir, "training-set")
    requests = parsing.parsed_requests(table(spark, tables_dir, "log_lines"))
    # Generated and sorted once; the checkpointed result keeps its time-ordered
    # partitions, so every write below lists rows in time order without sorting again.
    labelled = synthesis.build_training_set(requests, n, k, seed, repeat_last)
    write_labelled_csv(labelled, f"{base}/labelled")
    lines = labelled.select("anomalous", render.render_line(REPLAY_OFFSET).alias("line"))
    write_log_lines(lines.filter(F.col("anomalous") == 0), f"{base}/normal.log")
    write_log_lines(lines, f"{base}/full.log")
    write_labelled_csv(labelled.select(*REQUEST_COLUMNS), f"{base}/replay")
    return labelled
