"""Sampling with replacement from value pools, reproducible and distributed.

A pool is the set of values of a field. Two ways to draw from it:

* uniform over *distinct* values: every distinct value gets an index 0..m-1
  in a data-defined order (hash of the value, then the value), and a draw is
  an equi-join on ``hash(seed, key, field) mod m``;
* weighted by *share of rows*: every distinct value owns an interval of width
  equal to its row count on [0, W); a draw ``r = hash mod W`` finds its value
  with a bucketed range join (buckets of width about W/m, so each draw meets
  about two candidate values however skewed the counts are).

Indexes come from hash blocks rather than a global sort: the value hash picks
one of ``blocks`` blocks, block sizes form a table of at most
``fields x blocks`` rows (small by construction, safe to broadcast), and each
block is ranked in its own task. The ranked pool (one row per distinct value)
is materialized once, since every draw job reads it several times. Nothing is
collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.draws import draw
from loglens.session import materialize

DEFAULT_BLOCKS = 1024


@dataclass
class Pools:
    """Indexed pools of several fields, ready for keyed draws."""

    uniform: DataFrame   # field, idx, value
    sizes: DataFrame     # field, m (number of distinct values)
    weighted: DataFrame  # field, bucket, start, cnt, value
    totals: DataFrame    # field, total, width

    def cache(self) -> "Pools":
        """Keep the indexed pools for repeated draws (their size is the distinct values)."""
        return Pools(*(df.persist(StorageLevel.MEMORY_AND_DISK)
                       for df in (self.uniform, self.sizes, self.weighted, self.totals)))

    def unpersist(self) -> None:
        for df in (self.uniform, self.sizes, self.weighted, self.totals):
            df.unpersist()


def long_values(df: DataFrame, fields: list[str], field_col: str = "field",
                value_col: str = "value") -> DataFrame:
    """Unpivot request fields into ``field, value`` text rows (nulls dropped)."""
    cols = [F.col(f).cast("string").alias(f) for f in fields]
    return (df.select(*cols).unpivot([], fields, field_col, value_col)
            .filter(F.col(value_col).isNotNull()))


def count_values(values: DataFrame, field_col: str = "field", value_col: str = "value") -> DataFrame:
    """Rows per distinct ``field, value`` (map-side combined): ``field, value, cnt``."""
    return (values.groupBy(field_col, value_col).agg(F.count(F.lit(1)).alias("cnt"))
            .withColumnRenamed(field_col, "field").withColumnRenamed(value_col, "value"))


def build_pools(values: DataFrame, blocks: int = DEFAULT_BLOCKS, field_col: str = "field",
                value_col: str = "value") -> Pools:
    """Index the ``field, value`` rows (duplicates count toward weights)."""
    return pools_from_counts(count_values(values, field_col, value_col), blocks)


def pools_from_counts(counted: DataFrame, blocks: int = DEFAULT_BLOCKS) -> Pools:
    """Index pools from ``field, value, cnt`` counts."""
    keyed = (counted.withColumn("_h", F.xxhash64(F.col("value")))
             .withColumn("_b", F.pmod("_h", F.lit(blocks))))
    block_stats = keyed.groupBy("field", "_b").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.sum("cnt").alias("_w"))
    before = Window.partitionBy("field").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_stats.select(
        "field", "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_w_off"))
    # offsets has at most fields x blocks rows: a proven bound, so broadcast it.
    joined = keyed.join(F.broadcast(offsets), ["field", "_b"])
    in_block = Window.partitionBy("field", "_b").orderBy("_h", "value")
    in_block_before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    ranked = materialize(joined.select(
        "field", "value", "cnt",
        (F.col("_n_off") + F.row_number().over(in_block) - 1).alias("idx"),
        (F.col("_w_off") + F.coalesce(F.sum("cnt").over(in_block_before), F.lit(0))).alias("start")))
    sizes = block_stats.groupBy("field").agg(F.sum("_n").alias("m"), F.sum("_w").alias("total"))
    totals = sizes.select("field", "total",
                          F.greatest(F.lit(1), F.ceil(F.col("total") / F.col("m"))).cast("bigint").alias("width"))
    uniform = ranked.select("field", "idx", "value")
    weighted = (ranked.join(F.broadcast(totals.select("field", "width")), "field")
                .select("field", "start", "cnt", "value",
                        F.explode(F.sequence(F.floor(F.col("start") / F.col("width")),
                                             F.floor((F.col("start") + F.col("cnt") - 1) / F.col("width"))))
                        .alias("bucket"))
                .select("field", "bucket", "start", "cnt", "value"))
    return Pools(uniform=uniform, sizes=sizes.select("field", "m"), weighted=weighted, totals=totals)


def sample_values(requests: DataFrame, pools: Pools, seed: int, key_cols: list[str],
                  weighted_fields: set[str] | frozenset = frozenset(),
                  stream: str = "pool") -> DataFrame:
    """Draw one value per request row ``key_cols..., field``.

    Fields in ``weighted_fields`` are drawn by share of rows, others uniformly
    over distinct values. ``stream`` names an independent sequence of draws, so
    two jobs with the same seed and keys do not draw alike. Returns
    ``key_cols..., field, value``.
    """
    h = draw(seed, [*key_cols, "field"], stream)
    req = requests.select(*key_cols, "field", h.alias("_h"))
    weighted_names = sorted(weighted_fields)
    is_weighted = F.col("field").isin(weighted_names) if weighted_names else F.lit(False)
    # sizes and totals have one row per field: a proven bound.
    uni = (req.filter(~is_weighted).join(F.broadcast(pools.sizes), "field")
           .select(*key_cols, "field", F.pmod("_h", F.col("m")).alias("idx"))
           .join(pools.uniform, ["field", "idx"])
           .select(*key_cols, "field", "value"))
    if not weighted_names:
        return uni
    wr = (req.filter(is_weighted).join(F.broadcast(pools.totals), "field")
          .select(*key_cols, "field", F.pmod("_h", F.col("total")).alias("_r"), "width"))
    wr = wr.withColumn("bucket", F.floor(F.col("_r") / F.col("width")))
    wsel = (wr.join(pools.weighted, ["field", "bucket"])
            .filter((F.col("_r") >= F.col("start")) & (F.col("_r") < F.col("start") + F.col("cnt")))
            .select(*key_cols, "field", "value"))
    return uni.unionByName(wsel)


def sample_from_pool(log: DataFrame, field: str = "path", n: int = 1000, seed: int = 42,
                     weighted: bool = False, blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """``n`` draws with replacement from one field's pool: ``draw_id, value``.

    Uniform over distinct non-null values, or weighted by their share of rows.
    The same seed gives the same rows under any partitioning.
    """
    pools = build_pools(long_values(log, [field]), blocks=blocks)
    spark = log.sparkSession
    req = spark.range(1, n + 1).select(F.col("id").alias("draw_id"), F.lit(field).alias("field"))
    out = sample_values(req, pools, seed, ["draw_id"], {field} if weighted else set())
    return out.select("draw_id", "value")
