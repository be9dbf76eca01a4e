"""Keyed draws from pools: values from the pool, reproducible, and fair."""

import math
from collections import Counter

from loglens.operators.sampling import build_pools, long_values, sample_from_pool


def _log(spark):
    # A skewed field: 'hot' holds half the rows; includes an empty string value and a null.
    rows = [("hot",)] * 600 + [(f"v{i % 7}",) for i in range(560)] + [("",)] * 40 + [(None,)] * 5
    return spark.createDataFrame(rows, "path string")


def test_uniform_draws_are_fair_and_from_pool(spark):
    log = _log(spark)
    m = 9
    n = 1000 * m
    got = Counter(r.value for r in sample_from_pool(log, "path", n, seed=3).collect())
    assert set(got) <= {"hot", "", *[f"v{i}" for i in range(7)]}
    p = 1 / m
    sd = math.sqrt(n * p * (1 - p))
    for v in ["hot", "", "v0", "v6"]:
        assert abs(got[v] - n * p) <= 5 * sd


def test_weighted_draws_follow_shares(spark):
    log = _log(spark)
    n = 20000
    got = Counter(r.value for r in sample_from_pool(log, "path", n, seed=5, weighted=True).collect())
    total = 1200
    for v, c in [("hot", 600), ("v0", 80), ("", 40)]:
        p = c / total
        assert abs(got[v] - n * p) <= 5 * math.sqrt(n * p * (1 - p))


def test_same_rows_under_any_partitioning(spark):
    log = _log(spark)
    a = sorted(sample_from_pool(log, "path", 500, seed=11, weighted=True).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(sample_from_pool(log.repartition(7), "path", 500, seed=11, weighted=True).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and len(a) == 500


def test_pool_indexes_are_dense_and_buckets_cover(spark):
    pools = build_pools(long_values(_log(spark), ["path"]), blocks=4)
    idx = sorted(r.idx for r in pools.uniform.collect())
    assert idx == list(range(9))
    w = pools.weighted.toPandas()
    total = pools.totals.first()
    # Every position of [0, total) lies in exactly one value interval, found through its bucket.
    for r in range(0, total.total, 37):
        b = r // total.width
        hits = w[(w.bucket == b) & (w.start <= r) & (r < w.start + w.cnt)]
        assert len(hits) == 1
