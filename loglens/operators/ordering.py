"""Global positions and running totals without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` sends every row to one task.
These helpers use the classic two-level scheme instead:

1. range-partition on the full order key (Spark samples split points, so even a
   key shared by a third of the rows is spread over many partitions), sort within
   partitions, and number rows locally;
2. materialize that numbering in the shared checkpoint folder, so the block
   sizes and the rows always agree, even if executors are lost;
3. take prefix sums over the small table of block totals (one row per block and
   group) and add them back with a join on the block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

#: Input for each range partition.
RANGE_BYTES = 128 << 20
_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row in partition


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def planned_partitions(df: DataFrame, target_bytes: int = RANGE_BYTES) -> int:
    """Range partitions for ``df``: one for each ``target_bytes`` of the files that it reads.

    At least as many as the session shuffles into, which is all for rows that come from no files.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    files = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.getClass().getSimpleName() == "LogicalRelation"]
    size = sum(int(str(leaf.stats().sizeInBytes())) for leaf in files)
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-size // target_bytes))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    out = left.join(right, cond, "inner")
    for k in keys:
        out = out.drop(right[k])
    return out


def _blocked(df: DataFrame, keys: list[Column], partitions: int | None) -> DataFrame:
    """Range-partitioned, locally sorted, numbered and checkpointed rows.

    A per-row id is the last sort key, so even identical rows (a group of
    copies holding a large share of the data) are split between ranges. The id
    depends on the input layout, which is why the numbering is checkpointed
    before anything reads it twice.
    """
    n = partitions or planned_partitions(df)
    keys = [*keys, F.col("_tie")]
    numbered = (df.withColumn("_tie", F.monotonically_increasing_id())
                .repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_rid", F.monotonically_increasing_id()))
    numbered = numbered.select(
        *df.columns,
        F.shiftright("_rid", _LOCAL_BITS).alias("_blk"),
        F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_loc"))
    return materialize(numbered)


def with_positions(df: DataFrame, order: list, partition_by: list[str] | None = None,
                   out_col: str = "position", start: int = 1,
                   partitions: int | None = None) -> DataFrame:
    """Add dense positions ``start, start+1, ...`` in a total order, per group.

    ``order`` should make the order total (add tie-breakers), otherwise equal
    rows are numbered in an arbitrary but consistent way.
    """
    groups = list(partition_by or [])
    keys = [_col(c) for c in groups] + [_col(c) for c in order]
    blocked = _blocked(df, keys, partitions)
    sizes = blocked.groupBy("_blk", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                 F.min("_loc").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_blk", *groups, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    joined = _null_safe_join(blocked, offsets, ["_blk", *groups])
    pos = F.col("_off") + F.col("_loc") - F.col("_first") + F.lit(start)
    return joined.select(*df.columns, pos.alias(out_col))


def with_running_totals(df: DataFrame, order: list, sums: dict[str, str],
                        partition_by: list[str] | None = None, inclusive: bool = True,
                        partitions: int | None = None) -> DataFrame:
    """Add running totals ``{out_col: value_col}`` in a total order, per group.

    ``inclusive`` counts the current row; otherwise the total of rows before it.
    """
    groups = list(partition_by or [])
    keys = [_col(c) for c in groups] + [_col(c) for c in order]
    blocked = _blocked(df, keys, partitions)
    totals = blocked.groupBy("_blk", *groups).agg(
        *[F.sum(v).alias(f"_t_{o}") for o, v in sums.items()])
    before = Window.partitionBy(*groups).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", *groups, *[
        F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_o_{o}") for o in sums])
    frame_end = 0 if inclusive else -1
    local = Window.partitionBy("_blk", *groups).orderBy("_loc").rowsBetween(Window.unboundedPreceding, frame_end)
    within = blocked.select(*df.columns, "_blk", *[
        F.coalesce(F.sum(v).over(local), F.lit(0)).alias(f"_w_{o}") for o, v in sums.items()])
    joined = _null_safe_join(within, offsets, ["_blk", *groups])
    return joined.select(*df.columns, *[
        (F.col(f"_o_{o}") + F.col(f"_w_{o}")).alias(o) for o in sums])


def blocked_running_sum(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                        out_col: str, block_size: int = 1 << 20) -> DataFrame:
    """Running sum of ``value_col`` by an integer ``order_col`` within groups.

    Blocks are ranges of the order column itself (``order_col // block_size``),
    so no checkpoint is needed: a hot group is split into many blocks, block
    totals are summed over the small block table, and each block is summed in
    its own task. ``order_col`` must be unique within a group.
    """
    blk = F.floor(F.col(order_col) / F.lit(block_size))
    with_blk = df.withColumn("_blk", blk)
    totals = with_blk.groupBy(*group_cols, "_blk").agg(F.sum(value_col).alias("_t"))
    before = Window.partitionBy(*group_cols).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_blk", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy(*group_cols, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = _null_safe_join(with_blk, offsets, [*group_cols, "_blk"])
    return joined.select(*df.columns, (F.col("_off") + F.sum(value_col).over(local)).alias(out_col))
