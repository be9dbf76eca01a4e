"""Document placement by a hierarchical weighted hash tree.

A topology is a list of regions, each a list of racks, each a list of shard weights. A row
descends it level by level: every child draws ``-ln(u) / weight`` with ``u`` hashed from the
row's key and the child's place, and the least draw wins. Children are thus chosen in
proportion to their weights, no table of placements is kept, and a changed weight moves rows
only into or out of the subtree that changed. New capacity joins as a region of its own, so
it takes rows from all others and nothing moves between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ordering import with_positions
from loglens.session import materialize
from loglens.sources.tables import table_path

Topology = list[list[list[float]]]
#: 2 regions of 2 racks of 4 equal shards.
SIXTEEN_SHARDS: Topology = [[[1.0] * 4] * 2] * 2


def grow(topology: Topology, weight: float = 1.0) -> Topology:
    """The topology with one more shard, in a region of its own."""
    return [*topology, [[weight]]]


def _draw(key: list[Column], level: str, place: list[Column], weights: Column, width: int) -> Column:
    """Index of the child with the least weighted draw; children of no weight never win."""
    draws = []
    for child in range(width):
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(level), *place, F.lit(child), *key), 11) + F.lit(0.5)) / F.lit(2.0**53)
        weight = F.get(weights, F.lit(child))
        draws.append(F.struct(F.when(weight > 0, -F.log(unit) / weight).otherwise(F.lit(float("inf"))).alias("draw"),
                              F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"] if width > 1 else F.lit(0)


def _table(rows: list) -> Column:
    return F.array(*[_table(r) if isinstance(r, list) else F.lit(r) for r in rows])


def place(rows: DataFrame, keys: list[str], topology: Topology, out: str = "shard") -> DataFrame:
    """Add the shard number of each row; shards are numbered in the order of the topology.

    Rows with equal keys, nulls included, share a shard. A column named ``out`` gives way to the new one.
    """
    names = [f"c{i}" for i in range(len(rows.columns))]  # own names: the caller's may clash
    key = [F.col(names[rows.columns.index(k)]) for k in keys]
    kept = {n: c for n, c in zip(names, rows.columns) if c != out}
    racks, shards = max(map(len, topology)), max(len(r) for g in topology for r in g)
    rack_weights = [[sum(r) for r in g] + [0.0] * (racks - len(g)) for g in topology]
    shard_weights = [[r + [0.0] * (shards - len(r)) for r in g] + [[0.0] * shards] * (racks - len(g)) for g in topology]
    firsts, n = [], 0
    for region in topology:
        firsts.append([])
        for rack in region:
            firsts[-1].append(n)
            n += len(rack)
        firsts[-1] += [0] * (racks - len(region))
    region, rack = F.col("region"), F.col("rack")
    weights = F.get(F.get(_table(shard_weights), region), rack)
    return (rows.toDF(*names)
            .withColumn("region", _draw(key, "region", [], _table([sum(w) for w in rack_weights]), len(topology)))
            .withColumn("rack", _draw(key, "rack", [region], F.get(_table(rack_weights), region), racks))
            .withColumn("shard", (F.get(F.get(_table(firsts), region), rack)
                                  + _draw(key, "shard", [region, rack], weights, shards)).cast("int"))
            .select(*kept, "shard").toDF(*kept.values(), out))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in 16 shards by id, number them in each shard and show one more shard's effect.

    ``size`` is the text's UTF-8 bytes plus 1, ``text_crc32`` its checksum (0 for null or
    empty), ``slot`` a gapless number from 0 in each shard by ascending id, ``grown_shard``
    the placement once a 17th shard has joined.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = place(place(docs, ["doc_id"], SIXTEEN_SHARDS), ["doc_id"], grow(SIXTEEN_SHARDS), "grown_shard")
    numbered = with_positions(materialize(placed), ["doc_id", "text_crc32"], ["shard"], "slot", start=0)
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
