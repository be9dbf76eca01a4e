"""Traffic profiles: value pools, method shares, bounds and one-pass summaries.

All of these are aggregations with map-side partial combines, so a hot client
address or path is reduced before it is shuffled. Totals used as divisors are
scalar subqueries (one value), never cross joins or driver round trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.sampling import long_values

POOL_FIELDS = ["ip", "method", "path", "status", "referrer", "user_agent"]


def value_pools(log: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Distinct ``field, value`` pairs (value as text; nulls not listed)."""
    return long_values(log, fields or POOL_FIELDS).distinct()


def method_shares(log: DataFrame) -> DataFrame:
    """Each method's row count and share of all rows (case-sensitive)."""
    counts = log.groupBy("method").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.select("method", "rows", (F.col("rows") / total).alias("share"))


def log_bounds(log: DataFrame) -> DataFrame:
    """One row: row count, size range over non-null sizes, latest time."""
    return log.agg(F.count(F.lit(1)).alias("rows"),
                   F.min("size").alias("min_size"), F.max("size").alias("max_size"),
                   F.max("time").alias("latest_time"))


PROFILE_FIELDS = ["ip", "path", "status", "referrer", "user_agent"]


def traffic_profile(requests: DataFrame) -> DataFrame:
    """One row: volume, exact distinct values per field, size and time ranges,
    and the busiest client (ties to the smallest address).

    One pass: each request is spread into one row per profiled field and
    pre-aggregated per ``field, value`` (map-side, so a hot client is reduced
    before the shuffle), carrying size and time ranges along; one final
    aggregate over those groups gives every figure.
    """
    per_value = (requests.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                            for f in PROFILE_FIELDS])).alias("fv"), "size", "time")
        .filter(F.col("fv.value").isNotNull())
        .groupBy(F.col("fv.field").alias("field"), F.col("fv.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("size").alias("lo"), F.max("size").alias("hi"),
             F.min("time").alias("first"), F.max("time").alias("last")))
    is_ip = F.col("field") == "ip"

    def on_ip(c):
        return F.when(is_ip, F.col(c))

    top = F.min_by(F.when(is_ip, F.struct(F.col("value").alias("ip"), F.col("n"))),
                   F.when(is_ip, F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))))
    out = per_value.agg(
        F.coalesce(F.sum(on_ip("n")), F.lit(0)).cast("bigint").alias("requests"),
        *[F.count_if(F.col("field") == f).alias(name) for f, name in [
            ("ip", "distinct_ips"), ("path", "distinct_paths"), ("status", "distinct_statuses"),
            ("referrer", "distinct_referrers"), ("user_agent", "distinct_agents")]],
        F.min(on_ip("lo")).alias("min_size"), F.max(on_ip("hi")).alias("max_size"),
        F.min(on_ip("first")).alias("first_time"), F.max(on_ip("last")).alias("last_time"),
        top.alias("top"))
    return out.select("requests", "distinct_ips", "distinct_paths", "distinct_statuses",
                      "distinct_referrers", "distinct_agents", "min_size", "max_size",
                      "first_time", "last_time", F.col("top.ip").alias("top_ip"),
                      F.col("top.n").alias("top_ip_requests"))
