"""Line deduplication against its SQL, and its reversal."""

import os
from importlib import resources

import duckdb
import pytest

from loglens.llm import line_dedup
from loglens.llm.cuckoo import CuckooFilter
from loglens.llm.line_dedup import LineIndex, dedup_document_lines, drop_repeated_lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_equals_sql(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'").fetchall()
    want = con.execute(resources.files("loglens.llm").joinpath("line_dedup.sql").read_text()).fetchall()
    assert sorted(map(tuple, dedup_document_lines(spark, tables).collect())) == sorted(want)


def test_deleting_documents_brings_their_lines_back(spark):
    line = "a line that repeats"
    docs = spark.createDataFrame([(1, f"{line}\nshort\nonly here, in one"), (2, f"  {line.upper()}\t\nshort"), (3, line), (None, line), (4, None)],
                                 "doc_id long, text string")
    index = LineIndex.empty(spark).insert(docs)

    def texts(index):
        return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, index).collect()}

    assert texts(index) == {1: (f"{line}\nshort\nonly here, in one", 3, 0), 2: ("short", 2, 1), 3: ("", 1, 1), None: (line, 1, 0), 4: (None, 1, 0)}
    without = index.delete(docs.filter("doc_id = 1"))
    assert texts(without)[2] == (f"  {line.upper()}\t\nshort", 2, 0)
    assert texts(without)[3] == ("", 1, 1)
    alone = without.delete(docs.filter("doc_id = 2"))
    assert texts(alone)[3] == (line, 1, 0)
    assert alone.filters.count() > 0 and not any(CuckooFilter(list(r.parts)).contains([bytes(k.key) for k in index.references.collect()]).any()
                                                 for r in alone.filters.collect())
    assert texts(alone.insert(docs)) == texts(index)


def test_lines_stay_found_after_others_left_a_grown_filter(spark):
    lines = lambda name, n: "\n".join(f"line {i} of the {name} documents" for i in range(n))
    docs = spark.createDataFrame([(1, lines("first", 2000)), (2, lines("first", 2000)), (3, lines("later", 60_000)), (4, lines("later", 60_000))],
                                 "doc_id long, text string")
    first, rest = docs.filter("doc_id < 3"), docs.filter("doc_id < 4")
    index = LineIndex.empty(spark, 1).insert(first).insert(docs).delete(docs.filter("doc_id = 4"))
    got, want = (sorted(drop_repeated_lines(rest, i).select("doc_id", "n_dropped").collect()) for i in (index, LineIndex.empty(spark, 1).insert(rest)))
    assert got == want == [(1, 0), (2, 2000), (3, 0)]


def test_more_shards_and_slices_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PROBE_ROWS", 7)
    docs = spark.createDataFrame([(i, f"the line that all share\nshared by two, {i // 2}\nonly in {i}, nowhere else") for i in range(60)],
                                 "doc_id long, text string")
    small = LineIndex.empty(spark, 2).insert(docs.filter("doc_id < 4"))
    grown = small._changed(small.insert(docs).references, shard_keys=5)
    assert (small.shards, grown.shards) == (2, 8)
    got = {r.doc_id: r.text.split("\n") for r in drop_repeated_lines(docs, grown).collect()}
    assert got == {i: ["the line that all share"] * (i == 0) + [f"shared by two, {i // 2}"] * (i % 2 == 0) + [f"only in {i}, nowhere else"]
                   for i in range(60)}


def test_filter_holds_what_was_added_through_growth_and_removal():
    keys = [os.urandom(16) for _ in range(6000)]
    table = CuckooFilter()
    table.add(keys[:10])
    table.add(keys[10:5000])
    table.remove(keys[:2000])
    table = CuckooFilter(table.dump())
    assert table.contains(keys[2000:5000]).all()
    assert table.contains(keys[:2000] + keys[5000:]).mean() < 0.01
