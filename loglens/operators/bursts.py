"""Recent traffic of each request: how much came in just before it.

Requests are first summed by instant. Time is cut into spans as long as the look-back, so what an
instant looks back on lies in its own span and the one before. Every instant therefore enters its own
span and leaves the next one, and running sums within a span give all counts. A window's partition has
two rows for each distinct instant of a span at most, however heavy the traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOOK_BACK = 60


def recent_traffic(log: DataFrame, seconds: int = LOOK_BACK) -> DataFrame:
    """``time, requests_60s, errors_60s`` (named by ``seconds``) for every distinct time of ``log``.

    Counts the rows whose time lies in ``[time - seconds, time]``, both ends included, and those among
    them with a status of 400 or more. Rows without a time are not counted.
    """
    length = seconds * 1_000_000
    sums = log.filter(F.col("time").isNotNull()).groupBy("time").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"))
    at = F.unix_micros("time")
    span = F.floor(at / F.lit(length))
    # At an equal instant, what enters comes before what leaves: both ends of the look-back count.
    moves = sums.select("time", "requests", "errors", F.inline(F.array(
        F.struct(span.alias("span"), (2 * at).alias("turn"), F.lit(True).alias("enters")),
        F.struct((span + 1).alias("span"), (2 * (at + length) + 1).alias("turn"), F.lit(False).alias("enters")))))
    whole = Window.partitionBy("span").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def recent(c: str) -> Column:
        before = F.sum(F.when(F.col("enters"), 0).otherwise(F.col(c))).over(whole)
        return before + F.sum(F.when(F.col("enters"), F.col(c)).otherwise(-F.col(c))).over(so_far)

    return moves.select("time", "enters", *[recent(c).alias(f"{c}_{seconds}s") for c in ("requests", "errors")]).filter(
        "enters").drop("enters")
