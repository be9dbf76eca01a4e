"""Exact line deduplication across documents that can be extended and reversed.

The index has three tables. ``references`` holds every (line key, document) pair, so
deleting a document takes back just its own pairs. ``counts`` states exactly how many
documents are behind each key that two or more hold. ``filters`` has those keys in one
cuckoo filter a shard of the key space. Lines are first probed against the filters, which
rules out nearly all unique ones; what passes is settled by the counts. The number of shards
doubles as repeated keys grow, so a filter's size stays bounded.

A line's key is the line without white space ``[\\x20\\x09-\\x0D]`` at its ends and with
A-Z lower-cased; keys under ``MIN_KEY`` code points never count. A repeated key loses all
its lines except those in the smallest document id that holds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.cuckoo import CuckooFilter
from loglens.session import materialize
from loglens.sources.tables import table_path

MIN_KEY = 10
#: Shards of a new index, and repeated keys a shard, on average, from which their number doubles.
SHARDS, SHARD_KEYS = 64, 500_000
#: (key, document) pairs probed by one task at a time.
PROBE_ROWS = 250_000
_SPACE = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes | None]:
    """The 128-bit key of each line of ``text``; None for a line too short to count."""
    out: list[bytes | None] = []
    for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip(_SPACE).lower()  # of bytes: changes A-Z alone
        short = len(key) < MIN_KEY or len(key) < 4 * MIN_KEY and len(key.decode("utf-8", "replace")) < MIN_KEY
        out.append(None if short else xxhash.xxh3_128_digest(key))
    return out


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


@dataclass(frozen=True)
class LineIndex:
    """``references`` (key, doc), ``counts`` (key, docs, holder: the smallest id) and ``filters`` (shard, parts)."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int = SHARDS

    @classmethod
    def empty(cls, spark: SparkSession, shards: int = SHARDS) -> LineIndex:
        return cls(spark.createDataFrame([], "key binary, doc bigint"),
                   spark.createDataFrame([], "key binary, docs bigint, holder bigint"),
                   spark.createDataFrame([], "shard int, parts array<binary>"), shards)

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
        """Add the lines of ``docs``; pairs that the index already holds change nothing."""
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, ids = [], []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    own = {k for k in line_keys(text.as_py()) if k}
                    keys += own
                    ids += [doc] * len(own)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc"])

        rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")).filter(
            F.col(id_col).isNotNull())
        new = rows.mapInArrow(run, "key binary, doc bigint")
        return self._changed(materialize(self.references.union(new).distinct()))

    def delete(self, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
        """Take back all lines of the documents in ``ids``."""
        gone = ids.select(F.col(id_col).cast("bigint").alias("doc")).distinct()
        return self._changed(materialize(self.references.join(gone, "doc", "left_anti").select("key", "doc")), shrunk=True)

    def _changed(self, references: DataFrame, shard_keys: int = SHARD_KEYS, shrunk: bool = False) -> LineIndex:
        """The index after its references changed: filters gain and lose only what differs.

        If references are gone (``shrunk``), filters of several parts that lose keys are filled anew.
        """
        counts = materialize(references.groupBy("key").agg(
            F.count("*").alias("docs"), F.min("doc").alias("holder")).filter("docs > 1"))
        repeated, shards = counts.count(), self.shards
        while repeated > shards * shard_keys:
            shards *= 2
        held, old, new = self.filters, self.counts.select("key"), counts.select("key")
        if shards != self.shards:  # keys change places: fill all filters anew
            held, old = held.filter(F.lit(False)), old.filter(F.lit(False))
        elif shrunk:
            place = _shard(F.col("key"), shards).alias("shard")
            losing = old.join(new, "key", "left_anti").select(place).distinct()
            anew = F.broadcast(materialize(held.filter("size(parts) > 1").join(losing, "shard").select("shard")))  # a row a shard
            held = held.join(anew, "shard", "left_anti")
            old = old.select("key", place).join(anew, "shard", "left_anti").select("key")
        moves = new.join(old, "key", "left_anti").withColumn("gain", F.lit(True)).union(
            old.join(new, "key", "left_anti").withColumn("gain", F.lit(False)))

        def update(held: pa.Table, moved: pa.Table) -> pa.Table:
            table = CuckooFilter(held["parts"][0].as_py() if len(held) else None)
            keys = moved["key"].to_pylist(), moved["gain"].to_pylist()
            table.remove([k for k, gain in zip(*keys) if not gain])
            table.add([k for k, gain in zip(*keys) if gain])
            shard = (moved if len(moved) else held)["shard"][:1]
            return pa.table({"shard": shard, "parts": pa.array([table.dump()], pa.list_(pa.binary()))})

        filters = held.groupBy("shard").cogroup(
            moves.withColumn("shard", _shard(F.col("key"), shards)).groupBy("shard")).applyInArrow(
            update, held.schema)
        return LineIndex(references, counts, materialize(filters), shards)

    def repeats(self) -> DataFrame:
        """(doc, keys): the line keys that each document loses.

        A shard with more than ``PROBE_ROWS`` pairs, such as that of a very common line, is
        probed in slices of its documents.
        """
        pairs = self.references.withColumn("shard", _shard(F.col("key"), self.shards))
        slices = F.broadcast(pairs.groupBy("shard").agg(  # a row a shard
            F.ceil(F.count("*") / PROBE_ROWS).alias("slices")))
        probes = pairs.join(slices, "shard").select(
            "key", "doc", "shard", F.pmod(F.xxhash64("doc"), F.col("slices")).alias("slice"))
        tables = self.filters.join(slices, "shard").select(
            "shard", "parts", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice"))

        def probe(found: pa.Table, held: pa.Table) -> pa.Table:
            found, keys = found.select(["key", "doc"]), found["key"].to_pylist()
            if not keys or not len(held):
                return found.slice(0, 0)
            return found.filter(pa.array(CuckooFilter(held["parts"][0].as_py()).contains(keys)))

        maybe = probes.groupBy("shard", "slice").cogroup(tables.groupBy("shard", "slice")).applyInArrow(
            probe, "key binary, doc bigint")
        return maybe.join(self.counts, "key").filter("doc <> holder").groupBy("doc").agg(
            F.collect_list("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the text, plus ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before dropping; a null or empty text has one empty line and
    stays as it is. Rows without an id keep all lines. Other columns are left alone.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names: the caller's may clash
    at_id, at_text = docs.columns.index(id_col), docs.columns.index(text_col)
    plain = docs.toDF(*names)
    losses = index.repeats()
    joined = plain.join(losses, plain[names[at_id]].cast("bigint") == losses.doc, "left").select(
        *names, "keys")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keys in zip(batch.column(at_text), batch.column(len(names))):
                text, gone = text.as_py(), set(keys.as_py() or ())
                parts = (text or "").split("\n")
                if gone:
                    kept = [p for p, k in zip(parts, line_keys(text)) if k not in gone]
                    text = "\n".join(kept)
                lines.append(len(parts))
                dropped.append(len(parts) - len(kept) if gone else 0)
                texts.append(text)
            columns = batch.columns[:-1]
            columns[at_text] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                             [*names, "n_lines", "n_dropped"])

    fields = ", ".join(f"{n} {t}" for n, (_, t) in zip(names, plain.dtypes))
    return joined.mapInArrow(run, f"{fields}, n_lines bigint, n_dropped bigint").toDF(
        *docs.columns, "n_lines", "n_dropped")


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line deduplication of all documents, each kept text stated by its SHA-256."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    index = LineIndex.empty(spark).insert(docs)
    return drop_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
