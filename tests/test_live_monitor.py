"""The live monitor: publishing and scoring at once, restarts of either job, repeated delivery."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import models
from loglens.plans import logs
from loglens.plans.training import train_model
from loglens.sources.tables import read_table_stream
from loglens.sources.topic import Topic, as_envelopes, publish_to_folder
from loglens.streaming import pipelines as P
from loglens.streaming.monitor import LogMonitor, live_log_monitor


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_model(spark, f"{data_dir}/sf0.001", "rf_binary")[1]


@pytest.fixture(scope="module")
def expected(spark, data_dir, model):
    """All messages scored in one batch."""
    messages = as_envelopes(logs.publish_log_to_topic(spark, f"{data_dir}/sf0.001"), "t")
    flagged = P.flagged_binary(messages, models.load_artifact(model))
    return sorted(map(str, flagged.select(F.col("event_key").cast("long").alias("line_id"), *flagged.columns[1:]).collect()))


def wait(query):
    """Let a query finish one micro-batch with rows, then stop it."""
    while query.isActive and not [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]:
        query.awaitTermination(0.2)
    query.stop()
    assert query.exception() is None


def test_either_job_can_stop_and_restart(spark, sf001, scratch, model, expected):
    tables, base = scratch("lines"), scratch("monitor")
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet").repartitionByRange(5, "line_id")
    lines.write.parquet(f"{tables}/log_lines.parquet")
    monitor = LogMonitor(Topic("access-log", folder=f"{base}/topic"), base)
    publish = lambda: monitor.start_publisher(read_table_stream(spark, tables, "log_lines", 1))
    score = lambda: monitor.start_scorer(spark, model, per_trigger=1)
    scorer = score()  # before anything is published
    wait(publish())
    wait(scorer)
    some = monitor.flagged(spark).count()
    publisher = publish()
    wait(score())
    publisher.processAllAvailable()
    scorer = score()
    scorer.processAllAvailable()
    assert publisher.isActive and scorer.isActive
    publisher.stop()
    scorer.stop()
    found = monitor.flagged(spark)
    assert sorted(map(str, found.collect())) == expected
    assert found.count() == found.select("line_id").distinct().count() > some


def test_the_job_and_a_second_call(spark, sf001, scratch, model, expected):
    out = scratch("monitor-job")
    for _ in range(2):
        assert sorted(map(str, live_log_monitor(spark, sf001, out, model).collect())) == expected


def test_messages_delivered_again_are_stored_once(spark, sf001, scratch, model, expected):
    base = scratch("monitor-again")
    messages = as_envelopes(logs.publish_log_to_topic(spark, sf001), "t").coalesce(1)
    for _ in range(2):
        publish_to_folder(messages, f"{base}/topic")
    monitor = LogMonitor(Topic("t", folder=f"{base}/topic"), base)
    P.drain(monitor.start_scorer(spark, model, per_trigger=1))
    assert sorted(map(str, monitor.flagged(spark).collect())) == expected


class Recorder:
    """Stands in for a stream and its writer: notes what is called, as no broker is at hand."""

    def __init__(self):
        self.calls = {}

    def __getattr__(self, name):
        return self if name == "writeStream" else lambda *a, **k: self.calls.setdefault(name, []).append(a or k) or self


def test_publishing_to_a_broker():
    stream = Recorder()
    Topic("access-log", servers="a:9092,b:9092").publish(stream, "/shared/checkpoint", "publisher", "5 seconds")
    assert stream.calls == {
        "select": [("key", "value")], "format": [("kafka",)], "outputMode": [("append",)],
        "options": [{"kafka.bootstrap.servers": "a:9092,b:9092", "topic": "access-log"}],
        "option": [("checkpointLocation", "/shared/checkpoint")], "trigger": [{"processingTime": "5 seconds"}],
        "queryName": [("publisher",)], "start": [{}]}
    with pytest.raises(ValueError):
        Topic("access-log")
