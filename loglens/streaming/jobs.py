"""Streaming jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads its table as a file stream, runs until all available input is
processed, stops, and returns what its sink holds, read back as a batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import evaluation, models, parsing, wire
from loglens.plans._io import out_folder, table
from loglens.plans.training import saved_or_trained
from loglens.session import scratch_path
from loglens.sources.tables import read_table_stream
from loglens.sources.topic import as_envelopes
from loglens.sources.topic import read_topic as read_topic_source
from loglens.streaming import pipelines as P


#: Files that one micro-batch reads at most, so a large backlog is worked off in steps.
FILES_PER_BATCH = 64


def _stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int) -> DataFrame:
    return read_table_stream(spark, tables_dir, name, files_per_batch)


def read_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Deliver every stored message as a stream from the earliest position."""
    base = out_folder(spark, out_dir, "read-topic")
    q = P.to_files(_stream(spark, tables_dir, "wire_messages", files_per_batch), f"{base}/rows", f"{base}/checkpoint")
    P.drain(q)
    return spark.read.parquet(f"{base}/rows")


def stream_parsed_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Decode the message stream into flat event rows appended to a table (5 s trigger)."""
    base = out_folder(spark, out_dir, "parsed-events")
    events = P.parsed_events(_stream(spark, tables_dir, "wire_messages", files_per_batch))
    P.drain(P.to_files(events, f"{base}/rows", f"{base}/checkpoint", trigger=P.PARSED_TRIGGER))
    return spark.read.parquet(f"{base}/rows")


def stream_to_table(spark: SparkSession, tables_dir: str, name: str = "parsed_events",
                    out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep the parsed event stream in a named table that can be queried while it runs.

    The stream appends through the exactly-once file sink; once its first batch
    is committed, ``name`` is registered as a SQL view over the sink folder. The
    view is resolved again by every query, so it shows each newly committed
    batch, and never a partial one.
    """
    base = out_folder(spark, out_dir, "parsed-table")
    events = P.parsed_events(_stream(spark, tables_dir, "wire_messages", files_per_batch))
    q = P.to_files(events, f"{base}/rows", f"{base}/checkpoint", name=name, trigger=P.PARSED_TRIGGER)
    view = f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM parquet.`{base}/rows`"
    try:
        while q.lastProgress is None and q.isActive:
            q.awaitTermination(0.2)
        try:
            spark.sql(view)
        except AnalysisException:
            pass  # nothing committed yet (empty first batch): registered after the run
        q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    spark.sql(view)
    return spark.sql(f"SELECT * FROM `{name}`")


def stream_to_console(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Print all parsed events and all flagged anomalies, untruncated, as each micro-batch completes.

    Rows reach the driver as compressed text, one partition at a time, so a large batch never lies
    whole on it. Returns one row per query with the number of rows it printed.
    """
    base = out_folder(spark, out_dir, "console")
    artifact = models.load_artifact(saved_or_trained(spark, tables_dir, "rf_binary", None, f"{base}/model"))
    raw = _stream(spark, tables_dir, "wire_messages", files_per_batch)
    printed = {"parsed_console": 0, "anomaly_console": 0}

    def show(name: str, batch: DataFrame, batch_id: int) -> None:
        print(f"-- {name}, batch {batch_id}")
        printed[name] += P.print_rows(batch)

    for stream, name in ((P.parsed_events(raw), "parsed_console"), (P.flagged_binary(raw, artifact), "anomaly_console")):
        P.drain(stream.writeStream.queryName(name).option("checkpointLocation", f"{base}/checkpoint-{name}")
                .foreachBatch(lambda batch, batch_id, name=name: show(name, batch, batch_id)).start())
    return spark.createDataFrame(list(printed.items()), "query_name string, printed_rows long")


def with_event_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Clean the message stream and declare a 10-second event-time watermark."""
    base = out_folder(spark, out_dir, "watermarked")
    rows = P.cleaned(_stream(spark, tables_dir, "wire_messages", files_per_batch), keep=wire.POSITION)
    P.drain(P.to_files(rows, f"{base}/rows", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/rows")


def stream_score_binary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        model_path: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Score the message stream with a saved binary forest; append the flagged requests.

    Without ``model_path``, a forest is trained on the labelled log and saved first.
    """
    base = out_folder(spark, out_dir, "score-binary")
    artifact = models.load_artifact(saved_or_trained(spark, tables_dir, "rf_binary", model_path, f"{base}/model"))
    flagged = P.flagged_binary(_stream(spark, tables_dir, "wire_messages", files_per_batch), artifact)
    P.drain(P.to_files(flagged, f"{base}/rows", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/rows")


def stream_score_multiclass(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            model_path: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Score the message stream with a saved seven-class forest every 30 s; append the
    requests assigned to an anomaly class, with the class name.

    Without ``model_path``, a forest is trained on the labelled log and saved first.
    """
    base = out_folder(spark, out_dir, "score-multiclass")
    artifact = models.load_artifact(
        saved_or_trained(spark, tables_dir, "rf_multiclass", model_path, f"{base}/model"))
    flagged = P.flagged_multiclass(_stream(spark, tables_dir, "wire_messages", files_per_batch), artifact)
    P.drain(P.to_files(flagged, f"{base}/rows", f"{base}/checkpoint", trigger=P.MULTICLASS_TRIGGER))
    return spark.read.parquet(f"{base}/rows")


def measure_stream_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           model_path: str | None = None,
                           files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """How much of each kind of incident does the streaming binary scorer flag?

    Messages with known labels are streamed, cleaned and scored without their labels. Each
    micro-batch leaves a few counts a category, replaced if the batch runs again, and their sums
    are written as a table: all messages, those with a valid time (scored), the flagged ones and
    their share. For 'not anomalous' that share is the false-alarm rate.
    """
    base = out_folder(spark, out_dir, "stream-quality")
    artifact = models.load_artifact(saved_or_trained(spark, tables_dir, "rf_binary", model_path, f"{base}/model"))

    def count(batch: DataFrame, batch_id: int) -> None:
        scores = models.score(artifact, wire.wire_to_model_log(batch, keep=["category"]), keep=["category"])
        none = F.lit(0).cast("bigint")
        seen = batch.groupBy("category").agg(F.count("*").alias("messages"), none.alias("scored"), none.alias("flagged"))
        rated = scores.groupBy("category").agg(
            none.alias("messages"), F.count("*").alias("scored"), F.count_if(F.col("prediction") == 1).alias("flagged"))
        seen.unionByName(rated).coalesce(1).write.mode("overwrite").parquet(f"{base}/counts/batch={batch_id}")

    messages = _stream(spark, tables_dir, "labelled_messages", files_per_batch)
    P.drain(messages.writeStream.foreachBatch(count).option("checkpointLocation", f"{base}/checkpoint").start())
    sums = spark.read.parquet(f"{base}/counts").groupBy("category").agg(
        *[F.sum(c).alias(c) for c in ("messages", "scored", "flagged")])
    path = scratch_path(spark, "flagged-shares")
    sums.withColumn("flagged_share", F.coalesce(F.try_divide("flagged", "scored"), F.lit(0.0))).write.parquet(path)
    return spark.read.parquet(path)


def anomaly_report_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append detected anomalies (time and type) from the stream of multiclass scores.

    A stream-static join with the class table names the prediction; a prediction
    without a class name is kept with a null type.
    """
    base = out_folder(spark, out_dir, "anomaly-report-stream")
    scores = _stream(spark, tables_dir, "model_scores", files_per_batch)
    classes = table(spark, tables_dir, "model_classes")
    report = evaluation.anomaly_report(scores, classes, keep_unnamed=True)
    P.drain(P.to_files(report, f"{base}/rows", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/rows")


def windowed_traffic_counts(spark: SparkSession, tables_dir: str, window_seconds: int = 60,
                            out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Requests, errors and distinct clients per tumbling event-time window.

    Micro-batches write per-window, per-client partials idempotently; the final
    counts compact all partials, so late rows of any age are counted.
    """
    base = out_folder(spark, out_dir, "windowed-counts")
    rows = wire.wire_to_model_log(_stream(spark, tables_dir, "wire_messages", files_per_batch), keep=[])
    write = P.windowed_partials(f"{window_seconds} seconds")
    q = (rows.writeStream.foreachBatch(lambda df, bid: write(df, bid, f"{base}/partials"))
         .option("checkpointLocation", f"{base}/checkpoint").start())
    P.drain(q)
    return P.compact_windows(spark, f"{base}/partials", window_seconds)


def run_streams_on_one_source(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Run 'parsed' and 'timed' on one message source, list them, stop them, count sink rows."""
    base = out_folder(spark, out_dir, "two-streams")
    raw = _stream(spark, tables_dir, "wire_messages", files_per_batch)
    parsed = P.parsed_events(raw)
    timed = wire.drop_untimed(wire.parse_event_time(wire.decode_envelope(raw, keep=wire.POSITION))
                              .select(*wire.POSITION, "event_time"))
    q1 = P.to_files(parsed, f"{base}/parsed", f"{base}/checkpoint-parsed", name="parsed")
    q2 = P.to_files(timed, f"{base}/timed", f"{base}/checkpoint-timed", name="timed")
    try:
        active = {q.name for q in spark.streams.active}
        if not {"parsed", "timed"} <= active:
            raise RuntimeError(f"expected both queries to be active, found {sorted(active)}")
        q1.processAllAvailable()
        q2.processAllAvailable()
    finally:
        for q in (q1, q2):
            q.stop()
    counts = [spark.read.parquet(f"{base}/{n}").agg(F.count(F.lit(1)).alias("rows_written"))
              .select(F.lit(n).alias("query_name"), "rows_written") for n in ("parsed", "timed")]
    return counts[0].unionByName(counts[1])


def stream_log_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Publish each new parsable log line as a keyed JSON message to a message folder."""
    base = out_folder(spark, out_dir, "log-to-topic")
    lines = _stream(spark, tables_dir, "log_lines", files_per_batch)
    messages = wire.encode_events(parsing.parse_wire_events(lines), key_col="line_id")
    P.drain(P.to_files(as_envelopes(messages, "access-log"), f"{base}/messages", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/messages").select(F.col("offset").alias("line_id"), "key", "value")


def parsed_events_from_folder(spark: SparkSession, folder: str, out_dir: str, max_files_per_trigger: int = 1,
                              stop_after_batches: int | None = None) -> DataFrame:
    """Run the parsed event stream (with envelope positions) over a message folder.

    With ``stop_after_batches`` the query stops after that many micro-batches;
    calling again with the same ``out_dir`` resumes from the checkpoint.
    """
    raw = read_topic_source(spark, folder=folder, max_files_per_trigger=max_files_per_trigger)
    return _parsed_events_until(raw, out_dir, stop_after_batches)


def _parsed_events_until(raw: DataFrame, out_dir: str, stop_after_batches: int | None) -> DataFrame:
    q = P.to_files(P.parsed_events(raw, keep_position=True), f"{out_dir}/rows", f"{out_dir}/checkpoint")
    if stop_after_batches is None:
        P.drain(q)
    else:
        done: set[int] = set()
        try:
            while len(done) < stop_after_batches and q.exception() is None:
                q.awaitTermination(0.5)
                done |= {p["batchId"] for p in q.recentProgress if p.get("numInputRows", 0) > 0}
        finally:
            q.stop()
    return raw.sparkSession.read.parquet(f"{out_dir}/rows")


def stream_restart_exactly_once(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stop the parsed event stream after its first batch, restart it from its checkpoint, and
    count how often each message was written (once each)."""
    base = out_folder(spark, out_dir, "restart")
    raw = _stream(spark, tables_dir, "wire_messages", 1)
    _parsed_events_until(raw, base, stop_after_batches=1)
    rows = _parsed_events_until(raw, base, stop_after_batches=None)
    return rows.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
