"""Near-duplicate groups against brute force on made-up texts."""

import random

import pytest

from loglens.llm import near_dedup
from loglens.llm.graph import components


def _groups(rows, size, threshold=80):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("blocks", [(250_000, 500_000), (300, 900)])
def test_groups_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(near_dedup, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(near_dedup, "MEMBER_BLOCK", blocks[1])
    draw = random.Random(1)
    base = [f"w{draw.randrange(900)}" for _ in range(120)]
    rows = []
    for i in range(150):  # copies with none to many changed words
        words = list(base)
        for _ in range(draw.randrange(8)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "One two"), (204, "one TWO"), (205, "two one"), (206, "É one two"), (207, "é one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs, size=4).collect()}
    want = _groups(rows, 4)
    assert len({c for _, c in want.values()}) > 10
    assert got == want


def test_empty_table_and_repeated_and_missing_ids(spark):
    schema = "doc_id long, text string, id string, c long"
    assert near_dedup.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "x", 1), (1, "a b c d e f", "x", 1), (None, "a b c d e f", "y", 2), (2, "a b c d e f", "z", 3)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
