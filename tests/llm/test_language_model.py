"""The Pitman-Yor model on made-up rows and on held-out documents."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import pitman_yor
from loglens.llm.restaurants import Restaurants, sample


def words_of(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def test_held_out_documents(spark, sf01, monkeypatch):
    """Counts equal brute force, and the model expects unseen texts far better than word counts do."""
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 1 << 19)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()]
    known = Counter(w for i, t in docs if zlib.crc32(str(i).encode()) % 5 != 1 for w in words_of(t))
    n, v = known.total(), len(known)
    rows = {r.doc_id: r for r in pitman_yor.score_documents(spark, sf01).collect()}
    assert len(rows) == len(docs)
    for i, t in docs:
        tokens = words_of(t)
        want = sum(math.log10((known[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        r = rows[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in known for w in tokens), n)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0
    held = [r for r in rows.values() if r.held_out]
    assert len(held) > 150 and sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert all(r.spelled_score <= r.score + 1e-6 for r in held)


def test_odd_rows_and_layout(spark):
    texts = [None, "", " \n", "\x00\x00 a", "é É", "x" * 70_000, "the end " * 9_000, "The End", "the end"]
    docs = spark.createDataFrame([(i % 7, t, "s") for i, t in enumerate(texts)], "n_tokens long, text string, score string")
    score = lambda d, teaches=F.lit(True): sorted(
        (r[3], r[4], round(r[6], 6), round(r[7], 6)) for r in pitman_yor.score_texts(d.select("n_tokens", "text", "score", F.lit(1).alias("row")), teaches).collect())
    found = score(docs)
    assert len(found) == len(texts) and found == score(docs.repartition(3))
    assert score(docs.filter("false")) == [] and len(score(docs, F.lit(None).cast("boolean"))) == len(texts)


def trained(spark, lessons, texts):
    """Scores of ``texts`` by a model that learned from ``lessons`` only."""
    rows = [(t, True) for t in lessons] + [(t, False) for t in texts]
    docs = spark.createDataFrame([(i, t, b) for i, (t, b) in enumerate(rows)], "id long, text string, lesson boolean")
    found = {r.id: r for r in pitman_yor.score_texts(docs, F.col("lesson")).collect()}
    assert len(found) == len(rows)
    return [found[i] for i in range(len(lessons), len(rows))]


def test_the_word_before_counts(spark):
    """The same words in an order that was taught are more likely than in one that was not."""
    taught, other = trained(spark, ["red fish swim", "blue birds fly"] * 20, ["red fish swim", "fish red swim"])
    assert taught.base_score == other.base_score and taught.score > other.score + 2


@pytest.mark.parametrize("part_words", [4_000_000, 60])
def test_texts_add_up_to_one(spark, monkeypatch, part_words):
    """All texts of up to seven words: two taught ones and one that stands for all others. Also with split contexts."""
    monkeypatch.setattr(pitman_yor, "PART_WORDS", part_words)
    lessons = ["a", "b", "", "a b", "b a", "a a"] * 5
    texts = [" ".join(t) for n in range(8) for t in itertools.product("abz", repeat=n)]
    total = sum(10**r.score for r in trained(spark, lessons, texts))
    assert 0.97 < total < 1


def test_probabilities_add_up_to_one():
    """Over all 256 bytes after one context, seen or not."""
    keys = (np.int64(0x6162) << 8) | np.arange(256)
    counts = np.zeros(256, np.int64)
    counts[[100, 101, 102]] = [1, 40, 100_000]
    p, tables = sample(keys, counts, [3, 2], np.full(256, 1 / 256), seed=1)
    assert math.isclose(p.sum(), 1, rel_tol=1e-9) and p[102] > 0.99 and p[100] > p[99] > 0
    assert set(np.flatnonzero(tables)) == {100, 101, 102}


def test_seating_follows_the_model():
    """Two customers of one dish share a table as often as the model says."""
    rng, parent, together = np.random.default_rng(0), np.array([0.5, 0.5]), 0
    house = Restaurants(np.array([0, 0]), rng)
    house.fill(np.array([2, 0]), parent)
    for _ in range(4000):
        house.move(parent)
        together += len(house.size) == 1
    # One table: (1 - d); two: (strength + d) * p of the dish. Strength 1, discount 0.5.
    assert abs(together / 4000 - 0.5 / (0.5 + 1.5 * 0.5)) < 0.04


def test_packed_numbers():
    for numbers in ([], [0], [0, 0], [3, 255, 256], [-1, 2**63 - 1, -2**63], range(70_000)):
        numbers = np.array(numbers, np.int64)
        assert (pitman_yor._wide(pitman_yor._narrow(numbers)) == numbers).all()
        assert (pitman_yor._walked(pitman_yor._steps(numbers)) == numbers).all()


def test_parts_hear_only_of_their_texts(spark):
    """What is sent grows with the words, not with texts times parts."""
    docs = spark.range(20_000).select("id", F.concat(F.col("id") % 997, F.lit(" "), F.col("id") % 991).alias("text"), F.lit(True).alias("teaches"))
    none = np.empty(0, np.uint64)
    dealt = docs.coalesce(1).mapInArrow(pitman_yor._deal(300, pitman_yor.Often(none, none, none)), pitman_yor._DEALT)
    binary = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in dealt.dtypes if kind == "binary"]
    assert dealt.agg(F.sum(sum(binary, F.lit(0)))).first()[0] < 20 * 60_000
