"""Frequency indexes, feature vectors and the repeatable split."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loglens.operators import features

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
LABELLED = ("ip string, time timestamp, method string, path string, status int, size long, "
            "referrer string, user_agent string, anomalous int, category string")


def _log(spark, ips):
    rows = [(ip, T0 + dt.timedelta(seconds=i), "GET", "/", 200, None if i == 0 else 10, "-", "a", 0,
             "not anomalous") for i, ip in enumerate(ips)]
    return spark.createDataFrame(rows, LABELLED)


def test_index_ties_and_unseen(spark):
    log = _log(spark, ["b", "a", "c", "c", None])
    idx = {r.value: r["index"] for r in features.index_categoricals(log).filter("field = 'ip'").collect()}
    assert idx == {"c": 0.0, "a": 1.0, "b": 2.0}
    stage = features.FeatureStage.fit(log)
    probe = _log(spark, ["a", None, "zzz"])
    vecs = [r.features for r in stage.features(probe).orderBy("time").collect()]
    assert [v[3] for v in vecs] == [1.0, 3.0, 3.0]
    assert vecs[0][:3] == [200.0, 0.0, float(int(T0.replace(tzinfo=dt.timezone.utc).timestamp()))]


def test_capped_vocabulary_keeps_most_frequent(spark):
    log = _log(spark, ["b", "a", "c", "c", "d", "d", "d"])
    capped = features.capped_vocabulary_index(log, cap=2).filter("field = 'ip'").orderBy("index").collect()
    assert [(r.value, r.rows, r["index"]) for r in capped] == [("d", 3, 0.0), ("c", 2, 1.0)]
    vocab = features.capped_vocabularies(log, cap=2)
    assert vocab["ip"] == ["d", "c"] and vocab["method"] == ["GET"]


def test_index_label_and_unknown_category_is_an_error(spark):
    log = _log(spark, ["a"] * 3).union(
        _log(spark, ["b"]).withColumn("category", F.lit("ddos")).withColumn("anomalous", F.lit(1)))
    labels = {(r.target, r.class_name): r.label for r in features.index_label(log).collect()}
    assert labels == {("anomalous", "0"): 0.0, ("anomalous", "1"): 1.0,
                      ("category", "not anomalous"): 0.0, ("category", "ddos"): 1.0}
    stage = features.FeatureStage.fit(log, target="category")
    bad = _log(spark, ["a"]).withColumn("category", F.lit("slow_burst"))
    with pytest.raises(Exception, match="unknown category"):
        stage.label(bad).collect()


def test_split_is_repeatable_and_near_80_20(spark):
    log = spark.range(20000).select(F.col("id").cast("string").alias("ip"))
    a = features.split_train_test(log, seed=42)
    b = features.split_train_test(log.repartition(7).orderBy(F.rand(3)), seed=42)
    assert sorted(a.collect()) == sorted(b.collect())
    n = 20000
    test = a.filter("part = 'test'").count()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


def test_feature_stage_save_and_load(spark, scratch):
    log = _log(spark, ["b", "a", "c", "c"])
    stage = features.FeatureStage.fit(log)
    path = scratch("stage")
    stage.save(path)
    loaded = features.FeatureStage.load(spark, path)
    a = sorted(tuple(r.features) for r in stage.features(log).collect())
    b = sorted(tuple(r.features) for r in loaded.features(log).collect())
    assert a == b


def test_two_level_top_k_equals_full_ranking(spark):
    # Many values with tied counts, so the cut falls inside a tie.
    rows = [(f"v{i % 300}",) for i in range(3000)] + [(f"w{i}",) for i in range(40)]
    log = spark.createDataFrame(rows, "ip string").select(
        "ip", F.lit("GET").alias("method"), F.lit("/").alias("path"), F.lit("-").alias("referrer"),
        F.lit("a").alias("user_agent"))
    got = features.capped_vocabulary_index(log, cap=100, fields=["ip"], buckets=7).orderBy("index").collect()
    full = features.index_categoricals(log, fields=["ip"]).filter("`index` < 100").orderBy("index").collect()
    assert [(r.value, r.rows, r["index"]) for r in got] == [(r.value, r.rows, r["index"]) for r in full]


def test_rare_values_share_one_join(spark, monkeypatch):
    """Frequent, rare, null and unseen values get the index that a full ranking gives them."""
    monkeypatch.setattr(features, "MAX_VOCABULARY", 2)
    log = _log(spark, ["a"] * 5 + ["b"] * 4 + ["c"] * 3 + ["d"] * 2 + ["e", None]).withColumn("path", F.concat(F.lit("/"), "ip"))
    stage = features.FeatureStage.fit(log)
    index = {(r.field, r.value): r["index"] for r in stage.vocabulary.collect()}
    probe = log.union(_log(spark, ["zzz"]))
    out = stage.features(probe)
    for r in out.collect():
        assert [r.features[3], r.features[5]] == [index.get(("ip", r.ip), 5.0), index.get(("path", r.path), 5.0)]
    assert out.count() == probe.count()
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_copies_are_numbered_and_spread(spark, monkeypatch):
    monkeypatch.setattr(features, "COPY_BLOCK", 100)
    log = spark.createDataFrame([("hot", None)] * 1000 + [(f"v{i % 300}", i % 300) for i in range(450)], "ip string, n int")
    got = sorted((r.ip, r.copy) for r in features.number_copies(log).collect())
    want = [("hot", i) for i in range(1000)] + [(f"v{i % 300}", i // 300) for i in range(450)]
    assert got == sorted(want)
