"""Ranked search and hard negatives against brute force on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from loglens.llm import hard_negatives, lexical_search


def ranked(docs, items, top=10):
    """Every score, worked out text by text."""
    terms = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in b for _, b in bags) + 1)))
                        * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in terms(text) if bag[w])
            if score > 0:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 60)
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 2)
    draw = random.Random(5)
    words = ["the", "of", "Ähre", "x1", "naïve"] * 8 + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.randrange(1, 60))) for i in range(150)]
    docs += [(200 + i, docs[i][1].upper()) for i in range(30)] + [(300, None), (301, ""), (302, "\x00 ,;"), (303, "the " * 5000)]
    items = [(f"q{i}", text(12)) for i in range(12)] + [("the", "the the, OF"), ("none", None), ("rare", "w1-w2_zz"), ("zz", "zz")]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n long, rank int")
    got = lexical_search.search(table, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == ranked(docs, items)
    assert lexical_search.search(table.filter("false"), got.select("item_id", F.lit("a").alias("text"))).count() == 0
    assert lexical_search.search(table, got.filter("false").select("item_id", F.lit("a").alias("text"))).count() == 0


def mined(rows):
    """Hard negatives found by looking at all pairs."""
    ok = [(i, l, np.floor(256 * np.array(v, float)).astype(int)) for i, l, v in rows
          if l is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for a, label, q in ok:
        if a % 5 == 0:
            scores = sorted((-int(q @ v), i, l) for i, l, v in ok if i != a)
            for p, i, _ in [s for s in scores if s[2] == label][:5]:
                hard = [s for s in scores if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:3]
                out += [(a, i, r, j, -p, -s) for r, (s, j, _) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(size=8) * rng.choice([0.05, 0.6])).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[7][2]) for i in range(60)]  # copies tie everywhere
    rows += [(500, None, rows[0][2]), (505, 1, None), (510, 1, [float("nan")] * 8), (515, 1, [None] * 8), (520, 2, [0.0] * 8)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<float>, score int")
    found = hard_negatives.mine(table, F.col("vec_id") % 5 == 0)
    want = mined([(i, l, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, l, v in rows])
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300
    assert hard_negatives.mine(table.filter("false"), F.col("vec_id") % 5 == 0).count() == 0
