"""Streams equal batches, survive a restart, and count late rows."""


import pytest
from pyspark.sql import functions as F

from loglens.operators import models, wire
from loglens.sources.topic import as_envelopes, publish_to_folder, read_topic
from loglens.streaming import pipelines as P
from loglens.streaming.jobs import parsed_events_from_folder

EVENTS = ("line_id long, ip_address string, date_time string, request_type string, request_arg string, "
          "status_code int, response_size long, referrer string, user_agent string")


def _events(spark, start, n):
    rows = []
    for i in range(start, start + n):
        # Made-up requests: every 7th hours late, every 11th a server error, one bad date.
        hour = 1 if i % 7 == 0 else 12
        date = "31/Feb/2026:00:00:00 +0000" if i == start + 3 else f"02/Mar/2026:{hour:02d}:{i % 60:02d}:00 +0000"
        rows.append((i, f"10.0.0.{i % 5}", date, "GET", f"/p{i % 3} HTTP/1.1", 500 if i % 11 == 0 else 200,
                     None if i % 13 == 0 else i, "-", "agent"))
    return spark.createDataFrame(rows, EVENTS)


@pytest.fixture()
def folder(spark, scratch):
    path = scratch("messages")
    for part in range(4):
        msgs = wire.encode_events(_events(spark, part * 50, 50), key_col="line_id")
        publish_to_folder(as_envelopes(msgs, "t").coalesce(1), path)
    return path


def test_restart_writes_every_message_once(spark, folder, scratch):
    out = scratch("restart")
    first = parsed_events_from_folder(spark, folder, out, max_files_per_trigger=1, stop_after_batches=1).count()
    assert 0 < first < 200
    rows = parsed_events_from_folder(spark, folder, out, max_files_per_trigger=1)
    copies = rows.groupBy("topic", "partition", "offset").count()
    assert rows.count() == 200 and copies.filter("count != 1").count() == 0


def test_windowed_counts_include_late_rows(spark, folder, scratch):
    base = scratch("windows")
    stream = wire.wire_to_model_log(read_topic(spark, folder=folder, max_files_per_trigger=1), keep=[])
    write = P.windowed_partials("60 seconds")
    q = (stream.writeStream.foreachBatch(lambda df, bid: write(df, bid, f"{base}/partials"))
         .option("checkpointLocation", f"{base}/checkpoint").start())
    P.drain(q)
    got = sorted(P.compact_windows(spark, f"{base}/partials").collect())
    batch = wire.wire_to_model_log(spark.read.parquet(folder), keep=[])
    want = (batch.groupBy(F.window("time", "60 seconds").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 400).alias("errors"),
                 F.count_distinct("ip").alias("distinct_ips")))
    want = sorted(want.select("window_start", (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
                              "requests", "errors", "distinct_ips").collect())
    assert got == want and sum(r.requests for r in got) == 196  # four bad dates dropped


def test_stream_scores_equal_batch_scores(spark, folder, scratch):
    raw_batch = spark.read.parquet(folder)
    log = wire.wire_to_model_log(raw_batch, keep=[]).withColumn("anomalous", (F.col("status") >= 500).cast("int")) \
        .withColumn("category", F.lit("x"))
    fit = models.fit_feature_stages(log, "anomalous")
    art = models.fit_classifier("rf_binary", fit, models.training_rows(fit, log))
    base = scratch("scored")
    q = P.to_files(P.flagged_binary(read_topic(spark, folder=folder), art), f"{base}/rows", f"{base}/ck")
    P.drain(q)
    streamed = sorted(spark.read.parquet(f"{base}/rows").collect())
    batch = sorted(P.flagged_binary(raw_batch, art).collect())
    assert streamed == batch and len(batch) > 0


def test_windowed_counts_survive_a_restart(spark, folder, scratch):
    base = scratch("windows-restart")
    write = P.windowed_partials("60 seconds")

    def start():
        stream = wire.wire_to_model_log(read_topic(spark, folder=folder, max_files_per_trigger=1), keep=[])
        return (stream.writeStream.foreachBatch(lambda df, bid: write(df, bid, f"{base}/partials"))
                .option("checkpointLocation", f"{base}/checkpoint").start())

    first = start()
    while not [p for p in first.recentProgress if p.get("numInputRows", 0) > 0]:
        first.awaitTermination(0.2)
    first.stop()
    P.drain(start())
    got = P.compact_windows(spark, f"{base}/partials")
    batch = wire.wire_to_model_log(spark.read.parquet(folder), keep=[])
    assert got.agg(F.sum("requests")).first()[0] == batch.count()
    assert got.agg(F.sum("errors")).first()[0] == batch.filter("status >= 400").count()
