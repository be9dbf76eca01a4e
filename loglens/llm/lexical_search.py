"""Ranked lexical search by NRA over impact-sorted postings.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z lower-cased.
A document's score for a query is the sum, over the query's terms, of the term's weight times
the term's impact in the document (``_impact``); all scores are whole numbers.

1. *Postings.* Every document is reduced to its length and the frequencies of the terms that some
   query holds. A bit table of fixed size, made from all query terms, rules out nearly all others.
2. *Search.* Documents are dealt into shards of bounded size, queries into blocks. In a shard each
   term has a list of documents by falling impact. All lists of a query are read in step, from
   the top down and nowhere else. What was read gives each document a lower bound, the
   impacts at which the lists stand give it an upper one. Reading goes on until no document outside
   the best can reach them, and until both bounds of all that could tie with them are equal.
3. *Merge.* The best of all shards are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.shingles import hashed_words
from loglens.session import materialize
from loglens.sources.tables import table_path

TOP = 10
#: Documents of a shard and queries of a block, about.
SHARD_DOCS, BLOCK_QUERIES = 16_384, 1_000
#: Postings of each list that the first step reads; every further step doubles the depth.
FIRST_DEPTH = 64
#: Slots of the table that rules out terms of no query: 2 to this power, a bit each.
SLOT_BITS = 23
#: Bytes that part terms: all of ASCII but letters and digits.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(docs: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """(id, n, terms, times) of every row of (id, text): length, distinct terms and their frequencies.

    Terms whose slot is not ``wanted`` are left out of the lists, not of the length.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), NO_TERM):
                lengths = np.diff(words.bounds)
                doc, term = np.repeat(np.arange(len(lengths)), lengths), words.hashes
                if wanted is not None:
                    kept = wanted[term >> np.uint64(64 - SLOT_BITS)]
                    doc, term = doc[kept], term[kept]
                order = np.lexsort((term, doc))
                doc, term = doc[order], term[order]
                first = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])))[:len(doc)])
                offsets = pa.array(np.searchsorted(doc[first], np.arange(len(lengths) + 1)).astype(np.int32))
                times = np.diff(np.append(first, len(doc)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(lengths)), pa.array(lengths, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(term[first].view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], ["id", "n", "terms", "times"])
    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n bigint, terms array<bigint>, times array<bigint>")


def _wanted_slots(terms: DataFrame) -> np.ndarray:
    """The slots that hold a term, as a table of fixed size: at most 256 rows of 4 KB reach the driver."""
    slot = F.shiftrightunsigned("term", 64 - SLOT_BITS) + 1
    rows = terms.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    table = np.zeros((1 << SLOT_BITS) // 8, np.uint8).reshape(-1, 4096)
    for r in rows:
        table[r.bucket - 1] = np.frombuffer(r.bits, np.uint8)
    return np.unpackbits(table.ravel(), bitorder="little").astype(bool)


def _impact(times: np.ndarray, length: np.ndarray, texts: int, total: int) -> np.ndarray:
    """A term's share of a document's score for each unit of the term's weight.

    It grows with the frequency, ever more slowly, and falls with the document's length.
    """
    return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * length * texts // total))


def read_in_step(lists: list[tuple[np.ndarray, np.ndarray]], size: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` of ``size`` documents by the sum of their values, and all that tie with the last of them.

    Each list has (documents, values) by falling value, none above 0 left out.
    """
    low, depth, done = np.zeros(size, np.int64), 0, FIRST_DEPTH
    longest = max((len(d) for d, _ in lists), default=0)
    while True:
        for docs, values in lists:
            np.add.at(low, docs[depth:done], values[depth:done])
        # Where each list stands: no document that it has not shown yet can get more from it.
        edge = np.array([values[done] if done < len(values) else 0 for _, values in lists], np.int64)
        high = low + edge.sum()
        for (docs, _), e in zip(lists, edge.tolist()):
            if e:
                np.subtract.at(high, docs[:done], e)
        least = np.partition(low, size - top)[size - top] if size > top else 0
        open_ = high >= max(least, 1)
        if done >= longest or (high == low)[open_].all():
            best = np.flatnonzero(low >= max(least, 1))
            return best, low[best]
        depth, done = done, 2 * done


def _search(texts: int, total: int, top: int):
    def run(docs: pa.Table, queries: pa.Table) -> pa.Table:
        docs, queries = docs.combine_chunks(), queries.combine_chunks()
        ids, out = docs["id"].to_numpy(), []
        if len(ids) and len(queries):
            known, at = np.unique(queries["term"].to_numpy(), return_inverse=True)
            held, times = (docs[c].combine_chunks() for c in ("terms", "times"))
            doc = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
            held, times = held.flatten().to_numpy(), times.flatten().to_numpy()
            place = np.minimum(np.searchsorted(known, held), len(known) - 1)
            asked = known[place] == held
            doc, place = doc[asked], place[asked]
            impact = _impact(times[asked], docs["n"].to_numpy()[doc], texts, total)
            order = np.lexsort((-impact, place))
            doc, impact = doc[order], impact[order]
            cuts = np.searchsorted(place[order], np.arange(len(known) + 1)).tolist()
            query, weight = queries["query"].to_numpy(), queries["weight"].to_numpy()
            order = np.argsort(query, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(query[order])) + 1):
                lists = [(doc[cuts[t]:cuts[t + 1]], w * impact[cuts[t]:cuts[t + 1]])
                         for t, w in zip(at[rows].tolist(), weight[rows].tolist())]
                best, score = read_in_step(lists, len(ids), top)
                first = np.lexsort((ids[best], -score))[:top]
                out.append((np.full(len(first), query[rows[0]]), ids[best][first], score[first]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query", "id", "score"), (pa.array(c, pa.int64()) for c in columns))))
    return run


def term_weight(texts: Column, holding: Column) -> Column:
    """The weight of a term by the number of all documents and of those that hold it."""
    return F.floor(1000 * F.log((2 * texts + 2) / (2 * holding + 1)))


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", query_col: str = "item_id",
           text_col: str = "text", top: int = TOP) -> DataFrame:
    """The ``top`` documents of each query: query id, ``rank`` from 1, document id and ``score``.

    Equal scores rank by ascending document id; documents of score 0 are left out, so a query without
    terms, or with none that a document holds, has no rows. A term that a query repeats counts each
    time. Rows that share a query id are one query. Document ids are integers; rows without one are
    not ranked, yet count in the statistics.
    """
    asked = materialize(_terms(queries.select(F.col(query_col), F.col(text_col).cast("string"))).select(
        "id", F.explode(F.arrays_zip("terms", "times")).alias("t")).groupBy("id", F.col("t.terms").alias("term")).agg(
        F.sum("t.times").alias("times")))
    wanted = _wanted_slots(asked)
    held = materialize(_terms(docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string")), wanted))
    texts, total = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holding"))

    names = asked.select(F.col("id").alias("name")).distinct().withColumn("query", F.xxhash64(F.col("name").cast("string")))
    shards = 1 + texts // SHARD_DOCS
    blocks = 1 + names.count() // BLOCK_QUERIES
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(int(n) - 1)))
    weights = asked.join(holding, "term").select(
        F.xxhash64(F.col("id").cast("string")).alias("query"), "term",
        (F.col("times") * term_weight(F.lit(texts), F.col("holding"))).alias("weight")).filter("weight > 0")
    left = held.filter("id is not null and size(terms) > 0").select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"), "id", "n", "terms", "times")
    right = weights.select(every(shards).alias("shard"), F.pmod("query", F.lit(blocks)).cast("int").alias("block"),
                           "query", "term", "weight")
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        _search(texts, total, top), "query bigint, id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(names, "query").select("name", "rank", "id", "score").toDF(query_col, "rank", id_col, "score")


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    read = lambda name: spark.read.parquet(table_path(tables_dir, name))
    return search(read("documents"), read("benchmark"))
