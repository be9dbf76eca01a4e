"""Results that must not depend on the machine, the partitioning or the session's zone."""

import datetime as dt

import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from loglens.functions.grammar import clf_time, wall_clock
from loglens.operators import features, models, wire
from loglens.plans import logs, subscribers
from loglens.sources.csv import read_labelled_csv, write_labelled_csv
from loglens.sources.tables import read_table
from loglens.sources.topic import read_topic
from loglens.streaming import jobs


def test_forest_is_the_same_from_any_partitioning(spark, sf001):
    log = read_table(spark, sf001, "labelled_requests")
    fit = models.fit_feature_stages(log)
    trees = [models.fit_classifier("rf_binary", fit, models.training_rows(fit, log.repartition(n))).stages[2].toDebugString
             for n in (3, 8)]
    assert trees[0].split("\n", 1)[1] == trees[1].split("\n", 1)[1]


def test_split_shares_out_a_request_that_makes_up_much_of_the_log(spark, monkeypatch):
    monkeypatch.setattr(features, "COPY_BLOCK", 700)
    rows = spark.range(9000).select(F.when(F.col("id") < 3600, 0).otherwise(F.col("id")).alias("a"), F.lit(None).cast("string").alias("b"))
    parts = [features.split_train_test(rows.repartition(n)).groupBy("a", "part").count().orderBy("a", "part").collect() for n in (2, 7)]
    assert parts[0] == parts[1]
    assert sum(r["count"] for r in parts[0]) == 9000
    test = sum(r["count"] for r in parts[0] if r["part"] == "test")
    assert abs(test - 1800) < 4 * (9000 * 0.16) ** 0.5


# Made-up message values, most of them not one valid JSON object.
@pytest.mark.parametrize("value, ip", [
    ('{"ip_address": "10.0.0.1", "more": [1]}', "10.0.0.1"), ('{"ip_address": "10.0.0.1"} junk', None),
    ('{"ip_address": "10.0.0.1"}{"ip_address": "10.0.0.2"}', None), ('{"ip_address": "10.0.0.1"}, {"ip_address": "10.0.0.2"}', None),
    ("{'ip_address': '10.0.0.1'}", None), ('[{"ip_address": "10.0.0.1"}]', None), ('{"ip_address": "10.0.0.1"', None), ("", None)])
def test_only_one_valid_json_object_is_decoded(spark, value, ip):
    row = spark.createDataFrame([(value,)], "v string").select(wire.read_message(F.col("v")).alias("m")).first()
    assert (row.m.ip_address if row.m else None) == ip


def test_csv_keeps_texts_like_the_null_mark(spark, scratch):
    base = (1, dt.datetime(2026, 3, 2), "GET")
    rows = spark.createDataFrame([(*base, t) for t in ("\\N", "\\\\N", None, "", "N", "\\N\n")], "a int, b timestamp, c string, d string")
    path = scratch("csv")
    write_labelled_csv(rows, path)
    assert sorted(map(str, read_labelled_csv(spark, path, rows.schema).collect())) == sorted(map(str, rows.collect()))


def test_wall_clock_ignores_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_seconds(1793514600) AS t").select(wall_clock(F.col("t"), "+0000").alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.w == "01/Nov/2026:06:30:00"


def test_month_names_are_read_in_any_case(spark):
    dates = spark.createDataFrame([("02/Mar/2026:00:00:01 +0000",), ("02/MAR/2026:00:00:01 +0000",)], "t string")
    assert dates.select(clf_time(F.col("t")).alias("t")).distinct().count() == 1


def test_runs_on_one_folder_repeat_no_key(spark, sf001, scratch):
    for job, key in ((subscribers.register_subscribers, "signup_id"), (logs.publish_log_to_topic, "line_id"),
                     (jobs.stream_log_to_topic, "line_id")):
        out = scratch("twice")
        job(spark, sf001, out)
        again = job(spark, sf001, out)
        assert again.count() == again.select(key).distinct().count() > 0
    rows = spark.read.schema(read_topic(spark, folder=f"{out}/messages").schema).parquet(f"{out}/messages")
    assert rows.filter("topic is null or offset is null").count() == 0


@pytest.mark.parametrize("job", [jobs.stream_score_binary, jobs.stream_score_multiclass])
def test_stream_scorers_restart_on_their_folder(spark, sf001, scratch, job, monkeypatch):
    monkeypatch.setattr(jobs.P, "MULTICLASS_TRIGGER", "1 second")
    out = scratch("score")
    first = job(spark, sf001, out).count()
    assert job(spark, sf001, out).count() == first


def test_console_prints_every_row(spark, sf001, scratch, capsys):
    out = scratch("console")
    counts = dict(jobs.stream_to_console(spark, sf001, out).collect())
    flagged = jobs.stream_score_binary(spark, sf001, scratch("flagged"), model_path=f"{out}/model").count()
    events = spark.read.parquet(f"{sf001}/wire_messages.parquet").count()
    assert counts == {"parsed_console": events, "anomaly_console": flagged}
    assert sum(" | " in line for line in capsys.readouterr().out.splitlines()) == events + flagged


def test_printed_rows_reach_the_driver_compressed(spark, capsys, monkeypatch):
    received = []
    fetch = RDD.toLocalIterator
    monkeypatch.setattr(RDD, "toLocalIterator", lambda rdd, *a: (received.append(x) or x for x in fetch(rdd, *a)))
    monkeypatch.setattr(jobs.P, "PAGE_CHARS", 50_000)
    rows = spark.range(0, 6000, 1, 3).select("id", F.lit("GET /shop/list?page=é").alias("request"), F.lit(None).alias("none"))
    assert jobs.P.print_rows(rows) == 6000 and jobs.P.print_rows(rows.filter("false")) == 0
    text = capsys.readouterr().out
    assert text.splitlines() == [f"{i} | GET /shop/list?page=é | None" for i in range(6000)]
    assert len(received) >= 3 and sum(len(page) for *_, page in received) < len(text) / 5
