"""Request rows back into combined-format log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.grammar import wall_clock


def render_line(offset: str = "+0000", protocol: str = "HTTP/1.1") -> Column:
    """The combined-format line of the current row at a fixed zone offset.

    Ident and user are '-', the time is the wall clock at ``offset`` to the
    second, a null size is '-', and field text is copied as is.
    """
    return F.concat(
        F.col("ip"), F.lit(" - - ["), wall_clock(F.col("time"), offset), F.lit(f" {offset}] \""),
        F.col("method"), F.lit(" "), F.col("path"), F.lit(f" {protocol}\" "),
        F.col("status").cast("string"), F.lit(" "),
        F.coalesce(F.col("size").cast("string"), F.lit("-")),
        F.lit(' "'), F.col("referrer"), F.lit('" "'), F.col("user_agent"), F.lit('"'))


def render_access_log(log: DataFrame, offset: str = "+0000", keep: list[str] | None = None) -> DataFrame:
    """One ``line`` per request row (duplicates kept)."""
    return log.select(*(keep or []), render_line(offset).alias("line"))
