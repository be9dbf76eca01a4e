"""Plain-text access logs: one request per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.grammar import trimmed


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text log files into ``source, value`` (one row per line, fixed schema).

    ``source`` is the file a line came from. Distributed text scans carry no line
    number, so callers that need a position key it themselves.
    """
    return (spark.read.format("text").load(path)
            .select(F.input_file_name().alias("source"), F.col("value")))


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream: files added to the folder become new micro-batches."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.input_file_name().alias("source"), F.col("value"))


def trim_lines(lines: DataFrame, value_col: str = "value", out_col: str = "line") -> DataFrame:
    """Replace the raw line by ``line``: surrounding spaces, tabs, CR and LF removed.

    An empty line stays an empty string; inner text is untouched.
    """
    cols = [c for c in lines.columns if c != value_col]
    return lines.select(*cols, trimmed(value_col).alias(out_col))


def write_log_lines(lines: DataFrame, path: str, line_col: str = "line",
                    order_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write one line per row as a text folder.

    With ``order_by``, part files hold consecutive ranges in that order, so the
    folder read in file-name order is sorted (a distributed sort, not one task).
    """
    out = lines
    if order_by:
        out = out.orderBy(*order_by)
    out.select(F.col(line_col).alias("value")).write.mode(mode).text(path)
