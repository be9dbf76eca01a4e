"""Recent-traffic counts against brute force, and the forest that uses them."""

import random

from pyspark.sql import functions as F

from loglens.operators.bursts import recent_traffic
from loglens.plans import training
from loglens.schemas import LABELLED_COLUMNS


def test_counts_equal_brute_force(spark):
    draw = random.Random(2)
    # Microseconds before and after 1970, with ties, gaps of exactly a minute, and one heavy instant.
    at = [draw.choice([-1, 1]) * draw.randrange(200) * 1_000_000 + draw.randrange(3) for _ in range(600)]
    at += [60_000_000, 120_000_000, 120_000_001] + [90_500_000] * 300
    rows = [(t, draw.choice([200, 404, None])) for t in at]
    log = spark.createDataFrame(rows, "us long, status int").withColumn("time", F.timestamp_micros("us"))
    got = {r.us: (r.requests_60s, r.errors_60s) for r in recent_traffic(log).withColumn("us", F.unix_micros("time")).collect()}
    near = {t: [s for u, s in rows if t - 60_000_000 <= u <= t] for t in set(at)}
    assert got == {t: (len(s), sum(x == 404 for x in s)) for t, s in near.items()}
    assert recent_traffic(log.filter("false")).count() == 0
    assert recent_traffic(log.withColumn("time", F.lit(None).cast("timestamp"))).count() == 0


def test_burst_aware_forest(spark, sf001, scratch):
    out = scratch("bursts")
    rows = training.train_burst_aware_forest(spark, sf001, out)
    log = spark.read.parquet(f"{sf001}/labelled_requests.parquet")
    assert sorted(map(str, rows.select(LABELLED_COLUMNS).collect())) == sorted(map(str, log.select(LABELLED_COLUMNS).collect()))
    assert rows.filter("requests_60s < 1 or errors_60s > requests_60s or part not in ('train', 'test')").count() == 0
    equal = rows.groupBy(LABELLED_COLUMNS).agg(
        F.count_distinct("requests_60s", "errors_60s", "prediction", "plain_prediction").alias("n"))
    assert equal.filter("n <> 1").count() == 0
    shares = spark.read.parquet(f"{out}/flagged_shares")
    assert shares.agg(F.sum("requests")).first()[0] == rows.filter("part = 'test'").count()
    assert shares.columns == ["category", "requests", "flagged_share", "plain_flagged_share"]
