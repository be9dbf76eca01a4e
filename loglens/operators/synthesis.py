"""Labelled training data: synthetic normal traffic plus injected incidents.

Every random choice is a keyed hash draw (seed, row key, field), so the output
depends only on the seed and the input, never on partitioning, and a lost
executor recomputes identical rows. Rows are generated with ``spark.range``,
values are drawn from indexed pools by joins, the normal-traffic clock is a
block-wise running sum, and each incident's clock is folded inside its own row
(bursts have at most 101 rows) so no window shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.draws import choice, uniform_int, uniform_real
from loglens.operators.ordering import blocked_running_sum
from loglens.operators.sampling import DEFAULT_BLOCKS, Pools, pools_from_counts, sample_values
from loglens.schemas import INCIDENT_TYPES, LABELLED_COLUMNS, NORMAL_CATEGORY
from loglens.session import materialize

UNIFORM_FIELDS = ["ip", "path", "status", "referrer", "user_agent"]
INCIDENT_FIELDS = ["ip", "method", "path", "status", "referrer", "user_agent"]
BURST_FIELDS = ["ip", "method", "path", "referrer", "user_agent"]

# Status codes of an error spike.
ERROR_SPIKE_STATUSES = [301, 302, 403, 404, 500]
# Status codes of a cross-field incident, and its target path.
CROSS_FIELD_STATUSES = [200, 503]
CROSS_FIELD_PATH = "/internal/admin/access"

INCIDENT_COLUMNS = ["incident_id", "type", "ip", "time", "method", "path", "status", "size",
                    "referrer", "user_agent"]


def _rows(spark, n: int, name: str, rows_per_partition: int = 1 << 16) -> DataFrame:
    parts = max(1, -(-n // rows_per_partition))
    return spark.range(1, n + 1, 1, parts).select(F.col("id").alias(name))


@dataclass
class Profile:
    """What draws need from a pool log: indexed value pools and the bounds
    ``struct(lo, hi, latest)`` (size range over non-null sizes, latest time)."""

    pools: Pools
    bounds: Column

    def cache(self) -> "Profile":
        return Profile(self.pools.cache(), self.bounds)


def profile(log: DataFrame, pool_fields: list[str], weighted_time: bool = False,
            blocks: int = DEFAULT_BLOCKS) -> Profile:
    """Profile a pool log in one scan: every row is spread into one row a field, and the counts of their
    values, which feed the pools, carry the ranges of size and time along."""
    fields = pool_fields + (["time"] if weighted_time else [])
    text = {"time": F.unix_micros("time").cast("string")}
    values = log.select(
        F.col("size").alias("_size"), F.col("time").alias("_time"), F.lit("").alias("_row"),  # one value that every row has
        *[text.get(f, F.col(f).cast("string")).alias(f) for f in fields]).unpivot(["_size", "_time"], ["_row", *fields], "field", "value")
    # Materialized once: the pools and the bounds are several branches over these
    # counts, which the optimizer would otherwise recompute from the log per branch.
    counted = materialize(values.filter(F.col("value").isNotNull()).groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("cnt"), F.min("_size").alias("lo"), F.max("_size").alias("hi"), F.max("_time").alias("latest")))
    pools = pools_from_counts(counted.filter(F.col("field") != "_row").select("field", "value", "cnt"), blocks)
    bounds = counted.filter(F.col("field") == "_row").select(F.struct("lo", "hi", "latest")).scalar()
    return Profile(pools, bounds)


def _add_micros(ts: Column, micros: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def _pivot_values(values: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    return values.groupBy(*keys).pivot("field", fields).agg(F.first("value"))


def synthesize_traffic(seed_log: DataFrame, n: int = 10000, seed: int = 42,
                       blocks: int = DEFAULT_BLOCKS, block_size: int = 1 << 20) -> DataFrame:
    """``n`` normal requests continuing after a seed log (``row_id`` 1..n).

    Times are the latest seed time plus running sums of gaps of 100..500 ms;
    ip, path, status, referrer and agent are uniform over distinct seed values;
    the method is weighted by its share of seed rows; size is uniform over the
    seed's size range.
    """
    spark = seed_log.sparkSession
    prof = profile(seed_log, UNIFORM_FIELDS + ["method"], blocks=blocks)
    b = prof.bounds
    rows = _rows(spark, n, "row_id")
    gapped = rows.withColumn("gap_ms", uniform_int(seed, ["row_id"], "gap", 100, 500))
    clocked = blocked_running_sum(gapped, [], "row_id", "gap_ms", "elapsed_ms", block_size)
    base = clocked.select(
        "row_id",
        _add_micros(b.getField("latest"), F.col("elapsed_ms") * 1000).alias("time"),
        uniform_int(seed, ["row_id"], "size", b.getField("lo"), b.getField("hi")).alias("size"))
    pools = prof.pools
    fields = UNIFORM_FIELDS + ["method"]
    req = rows.select("row_id", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    drawn = _pivot_values(sample_values(req, pools, seed, ["row_id"], {"method"}, stream="normal"),
                          ["row_id"], fields)
    out = base.join(drawn, "row_id")
    return out.select("row_id", "ip", "time", "method", "path", F.col("status").cast("int").alias("status"),
                      "size", "referrer", "user_agent", F.lit(0).alias("anomalous"),
                      F.lit(NORMAL_CATEGORY).alias("category"))


def incident_profile(pool_log: DataFrame, blocks: int = DEFAULT_BLOCKS) -> Profile:
    """Pools of the request fields plus row-weighted request times, and bounds."""
    return profile(pool_log, INCIDENT_FIELDS, weighted_time=True, blocks=blocks)


def draw_incidents(pool_log: DataFrame, k: int = 1000, seed: int = 42,
                   prof: Profile | None = None, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """``k`` incidents (``incident_id`` 1..k), each with a type and a base request.

    The type is uniform over the six incident types; the time is that of a
    uniformly chosen pool row; every other field, method included, is uniform
    over distinct pool values; size is uniform over the pool's size range.
    """
    spark = pool_log.sparkSession
    prof = prof or incident_profile(pool_log, blocks)
    pools, b = prof.pools, prof.bounds
    ids = _rows(spark, k, "incident_id")
    fields = INCIDENT_FIELDS + ["time"]
    req = ids.select("incident_id", F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    drawn = _pivot_values(sample_values(req, pools, seed, ["incident_id"], {"time"}, stream="incident"),
                          ["incident_id"], fields)
    base = ids.select("incident_id",
                      choice(seed, ["incident_id"], "type", INCIDENT_TYPES).alias("type"),
                      uniform_int(seed, ["incident_id"], "size", b.getField("lo"), b.getField("hi")).alias("size"))
    out = base.join(drawn, "incident_id")
    return out.select("incident_id", "type", "ip", F.timestamp_micros(F.col("time").cast("bigint")).alias("time"),
                      "method", "path", F.col("status").cast("int").alias("status"), "size",
                      "referrer", "user_agent")


def _burst(incidents: DataFrame, prof: Profile, seed: int, kind: str,
           rows: tuple[int, int], gap: tuple[int, int], gap_unit_ms: int,
           repeat_last: bool) -> DataFrame:
    """Expand incidents of one type into bursts of rows with their own clock."""
    inc = incidents.filter(F.col("type") == kind)
    m = uniform_int(seed, ["incident_id"], f"{kind}:rows", rows[0], rows[1])

    def gap_of(j: Column) -> Column:
        return uniform_int(seed, [F.col("incident_id"), j], f"{kind}:gap", gap[0], gap[1]).cast("bigint")

    # Running clock folded per incident: offset of row i is the sum of gaps 1..i.
    offsets = F.transform(
        F.sequence(F.lit(1), m),
        lambda i: F.aggregate(F.transform(F.sequence(F.lit(1), i), gap_of),
                              F.lit(0).cast("bigint"), lambda acc, x: acc + x))
    exploded = inc.select("incident_id", F.col("time").alias("base_time"),
                          F.posexplode(offsets).alias("pos", "offset_units"))
    rows_df = exploded.select(
        "incident_id", (F.col("pos") + 1).cast("int").alias("seq"),
        _add_micros(F.col("base_time"), F.col("offset_units") * gap_unit_ms * 1000).alias("time"))
    keys = ["incident_id", "seq"]
    if kind == "error_spike":
        fields = BURST_FIELDS
        status = choice(seed, keys, f"{kind}:status", ERROR_SPIKE_STATUSES)
        size = uniform_int(seed, keys, f"{kind}:size", 0, 200).cast("bigint")
    else:
        fields = BURST_FIELDS + ["status"]
        b = prof.bounds
        status = F.col("status").cast("int")
        size = uniform_int(seed, keys, f"{kind}:size", b.getField("lo"), b.getField("hi"))
    req = rows_df.select(*keys, F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    drawn = _pivot_values(sample_values(req, prof.pools, seed, keys, stream=kind), keys, fields)
    out = rows_df.join(drawn, keys).select(
        *keys, "ip", "time", "method", "path", status.alias("status"), size.alias("size"),
        "referrer", "user_agent", F.lit(1).alias("anomalous"), F.lit(kind).alias("category"))
    if repeat_last:
        last = (out.join(inc.select("incident_id", m.alias("_m")), "incident_id")
                .filter(F.col("seq") == F.col("_m")).drop("_m")
                .withColumn("seq", F.col("seq") + 1))
        out = out.unionByName(last)
    return out


def inject_error_spike(incidents: DataFrame, prof: Profile, seed: int = 42,
                       repeat_last: bool = False) -> DataFrame:
    """5..10 rows per incident, gaps of 0..60 s, error statuses, sizes 0..200."""
    return _burst(incidents, prof, seed, "error_spike", (5, 10), (0, 60), 1000, repeat_last)


def inject_ddos(incidents: DataFrame, prof: Profile, seed: int = 42,
                repeat_last: bool = False) -> DataFrame:
    """30..100 rows per incident within seconds (gaps 0..2000 ms), every field redrawn."""
    return _burst(incidents, prof, seed, "ddos", (30, 100), (0, 2000), 1, repeat_last)


def inject_slow_burst(incidents: DataFrame, prof: Profile, seed: int = 42,
                      repeat_last: bool = False) -> DataFrame:
    """30..100 rows per incident spread over hours (gaps 60..600 s)."""
    return _burst(incidents, prof, seed, "slow_burst", (30, 100), (60, 600), 1000, repeat_last)


def _single(incidents: DataFrame, kind: str, **overrides: Column) -> DataFrame:
    inc = incidents.filter(F.col("type") == kind)
    cols = {c: F.col(c) for c in ["ip", "time", "method", "path", "status", "size", "referrer", "user_agent"]}
    cols.update(overrides)
    return inc.select("incident_id", *[v.alias(k) for k, v in cols.items()],
                      F.lit(1).alias("anomalous"), F.lit(kind).alias("category"))


def inject_size_anomaly(incidents: DataFrame, prof: Profile, seed: int = 42) -> DataFrame:
    """One row per incident with size uniform in [max, floor(max * f)], f in [2, 5]."""
    hi = prof.bounds.getField("hi")
    f = F.lit(2.0) + F.lit(3.0) * uniform_real(seed, ["incident_id"], "size_anomaly:factor")
    top = F.floor(hi * f).cast("bigint")
    size = uniform_int(seed, ["incident_id"], "size_anomaly:size", hi, top)
    return _single(incidents, "size_anomaly", size=size)


def inject_false_positive(incidents: DataFrame) -> DataFrame:
    """The unchanged base row labelled anomalous (deliberate label noise)."""
    return _single(incidents, "false_positive")


def inject_cross_field(incidents: DataFrame, seed: int = 42) -> DataFrame:
    """Referrer and agent swapped, the admin path, status 200 or 503."""
    return _single(incidents, "cross_field",
                   referrer=F.col("user_agent"), user_agent=F.col("referrer"),
                   path=F.lit(CROSS_FIELD_PATH),
                   status=choice(seed, ["incident_id"], "cross_field:status", CROSS_FIELD_STATUSES))


def inject_all(incidents: DataFrame, prof: Profile, seed: int = 42,
               repeat_last: bool = True) -> DataFrame:
    """Rows of all six incident types as labelled rows."""
    parts = [
        inject_error_spike(incidents, prof, seed, repeat_last),
        inject_ddos(incidents, prof, seed, repeat_last),
        inject_slow_burst(incidents, prof, seed, repeat_last),
        inject_size_anomaly(incidents, prof, seed),
        inject_false_positive(incidents),
        inject_cross_field(incidents, seed),
    ]
    out = None
    for p in parts:
        p = p.select(*LABELLED_COLUMNS)
        out = p if out is None else out.unionByName(p)
    return out


def append_anomalies(normal: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Bag union of normal and anomaly rows (duplicates kept)."""
    return normal.select(*LABELLED_COLUMNS).unionByName(anomalies.select(*LABELLED_COLUMNS))


def build_training_set(requests: DataFrame, n: int = 10000, k: int = 25, seed: int = 42,
                       repeat_last: bool = True, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Normal synthetic traffic after a seed log, plus ``k`` injected incidents.

    ``requests`` are parsed seed requests with a time. Incident pools are the
    synthetic normal rows, which are checkpointed once because pools, incidents
    and the final union all read them. With ``repeat_last`` every burst ends with
    an exact copy of its last row, as in the labelled logs this mirrors.
    The result is ordered by time and materialized once in the checkpoint
    folder, keeping its time-ordered partitions.
    """
    # Checkpoints (not caches): besides sharing the rows, they cut the plans, so the
    # union of six incident parts does not carry six copies of the synthesis plan.
    normal = materialize(synthesize_traffic(requests, n, seed, blocks).select(*LABELLED_COLUMNS))
    prof = incident_profile(normal, blocks).cache()
    incidents = materialize(draw_incidents(normal, k, seed, prof))
    anomalies = inject_all(incidents, prof, seed, repeat_last)
    out = materialize(append_anomalies(normal, anomalies).orderBy("time"))
    prof.pools.unpersist()
    return out
