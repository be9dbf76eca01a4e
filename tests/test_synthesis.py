"""Laws of the training-data generator on a small seed log built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.operators import synthesis
from loglens.schemas import LABELLED_COLUMNS

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


@pytest.fixture(scope="module")
def seed_log(spark):
    # Made-up seed requests with a repeated row, an empty referrer and a null size.
    rows = []
    for i in range(300):
        rows.append((f"10.0.0.{i % 11}", T0 + dt.timedelta(seconds=i, milliseconds=7 * i),
                     "GET" if i % 4 else "POST", f"/p/{i % 13}", [200, 404, 500][i % 3],
                     None if i == 5 else 100 + i, "" if i % 5 == 0 else "-", f"agent/{i % 3}",
                     0, "not anomalous"))
    rows.append(rows[10])
    return spark.createDataFrame(rows, "ip string, time timestamp, method string, path string, status int, "
                                       "size long, referrer string, user_agent string, anomalous int, category string")


def test_synthesize_traffic_laws(spark, seed_log):
    out = synthesis.synthesize_traffic(seed_log, n=2000, seed=9).toPandas().sort_values("row_id")
    assert list(out.row_id) == list(range(1, 2001))
    latest = seed_log.agg(F.max("time")).first()[0]
    gaps = out.time.diff().dt.total_seconds().iloc[1:] * 1000
    assert gaps.between(100, 500).all()
    first_gap = (out.time.iloc[0] - latest).total_seconds() * 1000
    assert 100 <= round(first_gap) <= 500
    seed = seed_log.toPandas()
    for f in ["ip", "path", "status", "referrer", "user_agent", "method"]:
        assert set(out[f]) <= set(seed[f])
    assert out["size"].between(seed["size"].min(), seed["size"].max()).all()
    assert (out.anomalous == 0).all() and (out.category == "not anomalous").all()
    # method follows shares: POST is a quarter of seed rows.
    assert abs((out.method == "POST").mean() - 76 / 301) < 0.05


def test_same_rows_under_any_partitioning(spark, seed_log):
    a = sorted(synthesis.synthesize_traffic(seed_log, 500, seed=4).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(synthesis.synthesize_traffic(seed_log.repartition(5), 500, seed=4).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_profile_reads_its_log_once(spark, seed_log, sf001, monkeypatch):
    from loglens.operators import parsing
    stored = []
    monkeypatch.setattr(synthesis, "materialize", lambda df: stored.append(df) or df)
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    synthesis.profile(parsing.parsed_requests(lines), ["ip", "path"], weighted_time=True)
    plan = stored[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 and plan.count("regexp_replace") == 1
    bounds = spark.range(1).select(synthesis.profile(seed_log, ["ip"]).bounds.alias("b")).first().b
    want = seed_log.agg(F.min("size"), F.max("size"), F.max("time")).first()
    assert tuple(bounds) == tuple(want)


def test_incidents_and_injections(spark, seed_log):
    prof = synthesis.incident_profile(seed_log)
    inc = synthesis.draw_incidents(seed_log, k=300, seed=2, prof=prof).cache()
    pdf = inc.toPandas()
    assert sorted(pdf.incident_id) == list(range(1, 301))
    assert set(pdf.type) == set(synthesis.INCIDENT_TYPES)
    assert set(pdf.time) <= set(seed_log.toPandas().time)
    assert set(pdf.method) == {"GET", "POST"}

    spikes = synthesis.inject_error_spike(inc, prof, seed=2, repeat_last=True).toPandas()
    per = spikes.groupby("incident_id").seq.max()
    assert per.between(6, 11).all()
    assert set(spikes.status) <= set(synthesis.ERROR_SPIKE_STATUSES)
    assert spikes["size"].between(0, 200).all()
    for _, g in spikes.sort_values(["incident_id", "seq"]).groupby("incident_id"):
        assert g.time.is_monotonic_increasing
        steps = g.time.diff().dt.total_seconds().iloc[1:-1]
        assert steps.between(0, 60).all()
        last, copy = g.iloc[-2], g.iloc[-1]
        assert (last.drop("seq") == copy.drop("seq")).all()

    ddos = synthesis.inject_ddos(inc, prof, seed=2).toPandas().sort_values(["incident_id", "seq"])
    assert set(ddos.incident_id) == set(pdf[pdf.type == "ddos"].incident_id) and set(ddos.category) == {"ddos"}
    base = pdf.set_index("incident_id").time
    for i, g in ddos.groupby("incident_id"):
        assert list(g.seq) == list(range(1, len(g) + 1)) and 30 <= len(g) <= 100
        steps = [*(g.time.diff().dt.total_seconds().iloc[1:]), (g.time.iloc[0] - base[i]).total_seconds()]
        assert all(0 <= s <= 2 for s in steps)
        assert g.ip.nunique() > 3 and g.path.nunique() > 3
    assert ddos["size"].between(100, 399).all()

    slow = synthesis.inject_slow_burst(inc, prof, seed=2).toPandas()
    span = slow.groupby("incident_id").time.agg(lambda t: (t.max() - t.min()).total_seconds())
    counts = slow.groupby("incident_id").seq.max()
    assert counts.between(30, 100).all()
    assert (span <= 60000).all()

    hi = seed_log.agg(F.max("size")).first()[0]
    sizes = synthesis.inject_size_anomaly(inc, prof, seed=2).toPandas()["size"]
    assert sizes.between(hi, 5 * hi).all()

    cross = synthesis.inject_cross_field(inc, seed=2).join(inc.select("incident_id", F.col("referrer").alias("r0"),
                                                                    F.col("user_agent").alias("a0")), "incident_id")
    for r in cross.collect():
        assert r.referrer == r.a0 and r.user_agent == r.r0 and r.path == "/internal/admin/access"
        assert r.status in (200, 503)

    fp = synthesis.inject_false_positive(inc).join(inc, "incident_id").count()
    assert fp == (pdf.type == "false_positive").sum()


def test_build_training_set_has_exactly_n_normal_rows(spark, seed_log):
    out = synthesis.build_training_set(seed_log.drop("anomalous", "category"), n=400, k=12, seed=1)
    pdf = out.toPandas()
    assert list(pdf.columns) == LABELLED_COLUMNS
    assert (pdf.category == "not anomalous").sum() == 400
    assert pdf.time.is_monotonic_increasing
    assert set(pdf[pdf.anomalous == 1].category) <= set(synthesis.INCIDENT_TYPES)


def test_training_set_job_writes_time_ordered_outputs(spark, sf001, scratch):
    import glob
    import os

    from loglens.operators import parsing
    from loglens.plans import synthesis as jobs

    out = scratch("training-set")
    rows = jobs.build_training_set(spark, sf001, n=3000, k=10, out_dir=out)
    assert rows.filter("anomalous = 0").count() == 3000
    text = []
    local = out.removeprefix("file:")
    for f in sorted(glob.glob(os.path.join(local, "full.log", "part-*"))):
        with open(f, encoding="utf-8") as fh:
            text.extend(line.rstrip("\n") for line in fh)
    assert len(text) == rows.count()
    lines = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "line_id long, value string")
    times = [r.time for r in parsing.parse_access_log(lines).orderBy("line_id").collect()]
    assert len(times) == len(text) and times == sorted(times)
    labelled = spark.read.options(header="true").csv(os.path.join(out, "labelled"))
    assert labelled.count() == rows.count()
