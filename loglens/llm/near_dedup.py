"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

1. *Sketch.* One permutation scatters a text's shingles over a ring of 2^32 places; a
   second one, applied after rotating the ring by k steps, gives signature coordinate k.
   The coordinates are cut into bands; each band's hash is a bucket key.
2. *Copies.* Texts with equal shingle sets form one class, so thousands of copies cost
   one member per bucket.
3. *Stars.* Every member of a bucket is compared with the bucket's smallest class on
   full shingle sets.
4. *Rest.* Members that did not link to that class are compared, again on full sets,
   with all members of their bucket, in blocks of bounded size.
5. Links are merged into connected components.

With 40 bands of 6 coordinates two texts of similarity 0.8 miss each other in all buckets
about 5 times in a million. Null, empty and word-free texts have no shingles and link with
nothing. Rows that share an id count as one document whose texts are all linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.graph import components
from loglens.llm.shingles import mix64, shingle_sets
from loglens.session import materialize
from loglens.sources.tables import table_path

COORDINATES, BANDS, ROWS = 120, 40, 6
#: Shingles compared at once in the last step, about: of unlinked members and of all members.
QUERY_BLOCK, MEMBER_BLOCK = 250_000, 500_000
#: Words of 64 bits in the filter that tells executors which texts to compare: 16 MB for any number of documents.
FILTER_WORDS = 1 << 20
_STEP = np.uint32(0x9E3779B1)


def _permute(x: np.ndarray, spare: np.ndarray) -> None:
    """A fixed bijection of the ring, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, None)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        if factor:
            np.multiply(x, np.uint32(factor), out=x)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Circulant MinHash coordinates, one row for each non-empty set."""
    ring = (mix64(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    turned, spare = np.empty_like(ring), np.empty_like(ring)
    out = np.empty((len(sets), COORDINATES), np.uint32)
    for k in range(COORDINATES):
        np.add(ring, np.uint32((k * int(_STEP)) & 0xFFFFFFFF), out=turned)
        _permute(turned, spare)
        out[:, k] = np.minimum.reduceat(turned, starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """Bucket keys: each coordinate serves in two bands, in different company."""
    order = np.concatenate([np.arange(COORDINATES), np.arange(COORDINATES).reshape(ROWS, -1).T.ravel()])
    rows = signature[:, order].reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(ROWS):
        key = mix64(key * np.uint64(0x2545F4914F6CDD1D) + rows[:, :, k])
    return key


def _list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    values = np.concatenate([*parts, np.empty(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, digest of the set, bands) of every row of (id, text)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in shingle_sets(batch.column(1), size):
                full = [i for i, s in enumerate(sets) if len(s)]
                bands: list[np.ndarray] = [np.empty(0, np.uint64)] * len(sets)
                if full:
                    for i, keys in zip(full, band_keys(signatures([sets[i] for i in full]))):
                        bands[i] = keys
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    _list_array(bands, pa.int64())], ["id", "n_shingles", "digest", "bands"])
    return docs.mapInArrow(run, "id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, sets in shingle_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(sets)), _list_array(sets, pa.int64())], ["c", "s"])
    return docs.mapInArrow(run, "c bigint, s array<bigint>")


def _block_links(threshold: int):
    """Links between the queries and the members of one block, thinned to a spanning forest."""
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        query = block["q"].to_numpy().astype(bool)
        ids, sets = block["c"].to_numpy(), block["s"].combine_chunks()
        values, sizes = sets.flatten().to_numpy(), np.diff(sets.offsets.to_numpy())
        owner = np.repeat(np.arange(len(ids)), sizes)
        asked = [values[a:a + n] for a, n in zip((sets.offsets.to_numpy()[:-1] - sets.offsets[0].as_py())[query].tolist(), sizes[query].tolist())]
        order = np.flatnonzero(~query[owner])
        order = order[np.argsort(values[order], kind="stable")]
        values, owner = values[order], owner[order]
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        out: list[tuple[int, int]] = []
        for c, s in zip(ids[query].tolist(), asked):
            lo, hi = np.searchsorted(values, s), np.searchsorted(values, s, side="right")
            found = [owner[a:b] for a, b in zip(lo.tolist(), hi.tolist()) if b > a]
            if not found:
                continue
            shared = np.bincount(np.concatenate(found), minlength=len(ids))
            for other in ids[(shared > 0) & (100 * shared >= threshold * (sizes + len(s) - shared))].tolist():
                if (x := root(c)) != (y := root(other)):
                    parent[x] = y
                    out.append((c, other))
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})
    return run


def _among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` (id, text) whose id is in ``ids`` (c), and a few others.

    A Bloom filter goes to the texts, so they need no shuffle. It has one size for all inputs: more ids only let more
    of the other rows pass. Each id sets four bits of one word.
    """
    def place(column: str) -> tuple[Column, Column]:
        mask = " | ".join(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64({column}), {at}) & 63 as int))" for at in (24, 30, 36, 42))
        return F.pmod(F.xxhash64(column), F.lit(FILTER_WORDS)), F.expr(mask)

    word, mask = place("c")
    words = F.broadcast(ids.select(word.alias("word"), mask.alias("mask")).groupBy("word").agg(F.bit_or("mask").alias("bits")))
    word, mask = place("id")
    return docs.join(words, (word == F.col("word")) & (F.col("bits").bitwiseAND(mask) == mask), "left_semi")


def _confirmed_links(docs: DataFrame, members: DataFrame, size: int, threshold: int) -> DataFrame:
    """Links (a, b) between classes that share a bucket, confirmed on full sets."""
    pivots = members.groupBy("bucket").agg(
        F.min("c").alias("p"), F.count("*").alias("n"), F.sum("size").alias("total")).filter("n > 1")
    members = materialize(members.join(pivots, "bucket"))
    sets = materialize(_sets(_among(docs, members), size))
    pairs = members.filter("c <> p").select("c", "p").distinct()
    other = sets.select(F.col("c").alias("p"), F.col("s").alias("t"))
    shared = F.size(F.array_intersect("s", "t"))
    stars = materialize(pairs.join(sets, "c").join(other, "p").filter(
        100 * shared >= threshold * (F.size("s") + F.size("t") - shared)).select("c", "p"))

    linked = stars.withColumn("linked", F.lit(True))
    rest = members.filter("n > 2").join(linked, ["c", "p"], "left").select(
        "bucket", "c", "size", "total", (F.col("linked").isNull() & (F.col("c") != F.col("p"))).alias("open"))
    opened = rest.filter("open").groupBy("bucket").agg(F.sum("size").alias("asked"))
    rest = rest.join(opened, "bucket").select(
        "bucket", "c", "open", F.ceil(F.col("asked") / QUERY_BLOCK).cast("int").alias("qs"),
        F.ceil(F.col("total") / MEMBER_BLOCK).cast("int").alias("ms"))
    place = F.xxhash64("c", "bucket")
    as_member = rest.select("bucket", "c", F.lit(False).alias("q"), F.pmod(place, F.col("ms")).alias("m"),
                            F.explode(F.sequence(F.lit(0), F.col("qs") - 1)).alias("k"))
    as_query = rest.filter("open").select("bucket", "c", F.lit(True).alias("q"),
                                          F.explode(F.sequence(F.lit(0), F.col("ms") - 1)).alias("m"),
                                          F.pmod(place, F.col("qs")).alias("k"))
    blocks = as_member.select("bucket", "c", "q", F.col("m").cast("int"), F.col("k").cast("int")).union(
        as_query.select("bucket", "c", "q", F.col("m").cast("int"), F.col("k").cast("int")))
    others = blocks.join(sets, "c").groupBy("bucket", "m", "k").applyInArrow(
        _block_links(threshold), "a bigint, b bigint")
    return stars.toDF("a", "b").union(others)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    threshold: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` percent or more.

    Returns one row per row of ``docs``: the id, ``n_shingles``, ``component_id`` (the smallest
    id reachable through links, itself included) and ``kept`` (true for that smallest id).
    Ids are integers; a row without an id is its own component, is kept and has a null component.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = materialize(sketch(docs, size))
    known = sketches.filter("id is not null and n_shingles > 0")
    classes = known.groupBy("digest").agg(F.min("id").alias("c"), F.first("bands").alias("bands"),
                                          F.first("n_shingles").alias("size"))
    members = classes.select("c", "size", F.explode("bands").alias("bucket"))
    links = _confirmed_links(docs, members, size, threshold)
    copies = known.select("id", "digest").join(classes.select("digest", "c"), "digest").select("id", "c")
    groups = components(links.union(copies.filter("id <> c")))
    return sketches.join(groups, sketches.id == groups.node, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles, similarity 0.8 or more."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), size=4)
