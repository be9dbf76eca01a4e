"""Streaming building blocks: sources, transforms and sinks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import models, wire
from loglens.schemas import NORMAL_CATEGORY

WATERMARK_DELAY = "10 seconds"
PARSED_TRIGGER = "5 seconds"
MULTICLASS_TRIGGER = "30 seconds"
#: Characters of printed rows that are compressed together, about, and how hard.
PAGE_CHARS, PAGE_LEVEL = 4 << 20, 9
SCORED_COLUMNS = ["event_key", "ip", "time", "method", "path", "status", "size", "referrer",
                  "user_agent", "unix_time"]


def parsed_events(raw: DataFrame, keep_position: bool = False) -> DataFrame:
    """Decoded flat event rows, every message kept (invalid ones as nulls)."""
    keep = wire.POSITION if keep_position else []
    d = wire.decode_envelope(raw, keep=keep)
    return d.select(*keep, *wire.EVENT_COLUMNS)


def with_event_watermark(log: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare ``time`` as event time. No stateful step follows, so no row is dropped."""
    return log.withWatermark("time", delay)


def cleaned(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded, timed, renamed and defaulted rows with the event-time watermark."""
    return with_event_watermark(wire.wire_to_model_log(raw, keep=keep))


def scored(raw: DataFrame, artifact: PipelineModel) -> DataFrame:
    """Cleaned rows scored by an artifact: prediction and class name added."""
    rows = cleaned(raw, keep=["event_key"])
    out = models.score(artifact, rows, keep=SCORED_COLUMNS)
    return out.select(*SCORED_COLUMNS, "prediction", "class")


def flagged_binary(raw: DataFrame, artifact: PipelineModel) -> DataFrame:
    """Rows a binary artifact predicts as 1."""
    return scored(raw, artifact).filter(F.col("prediction") == 1.0).select(*SCORED_COLUMNS, "prediction")


def flagged_multiclass(raw: DataFrame, artifact: PipelineModel) -> DataFrame:
    """Rows a seven-class artifact assigns to an anomaly class, judged by the class name."""
    return scored(raw, artifact).filter(F.col("class") != NORMAL_CATEGORY)


def to_files(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
             trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Append to a Parquet folder through the exactly-once file sink."""
    w = (df.writeStream.format("parquet").outputMode("append")
         .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w.start()


def drain(query: StreamingQuery) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def print_rows(batch: DataFrame) -> int:
    """Print every row, untruncated, and return their number.

    Tasks write and compress the text, all at the same time; the driver fetches it one partition at a
    time, so it never holds a large batch and receives a fraction of the text's size. The tasks'
    function is a local one, so workers need not have this library.
    """
    def pages_of(rows: Iterable[Row]) -> Iterator[tuple[int, int, bytes]]:
        """Rows as lines of text, some at a time: their number, the size of the text, and the text compressed."""
        def page() -> tuple[int, int, bytes]:
            text = "".join(lines).encode("utf-8", "surrogatepass")
            return len(lines), len(text), pa.Codec("zstd", PAGE_LEVEL).compress(text, asbytes=True)

        lines, size = [], 0
        for row in rows:
            lines.append(" | ".join(map(str, row)) + "\n")
            size += len(lines[-1])
            if size >= PAGE_CHARS:
                yield page()
                lines, size = [], 0
        if lines:
            yield page()

    pages, printed = batch.rdd.mapPartitions(pages_of).persist(StorageLevel.DISK_ONLY), 0
    try:
        pages.count()
        for rows, size, text in pages.toLocalIterator():
            print(pa.Codec("zstd").decompress(text, size, asbytes=True).decode("utf-8", "surrogatepass"), end="")
            printed += rows
    finally:
        pages.unpersist()
    return printed


def windowed_partials(window: str = "60 seconds"):
    """``foreachBatch`` function writing per-window, per-client partial counts.

    Each micro-batch's partials go to their own ``batch=<id>`` folder with
    overwrite, so a batch re-run after a restart replaces its own output and
    nothing is counted twice; no state is kept in memory between batches, and
    rows of any lateness land in their window.
    """
    def write(batch: DataFrame, batch_id: int, path: str) -> None:
        partial = (batch.groupBy(F.window("time", window).start.alias("window_start"), "ip")
                   .agg(F.count(F.lit(1)).alias("requests"),
                        F.count_if(F.col("status") >= 400).alias("errors")))
        partial.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def compact_windows(spark: SparkSession, path: str, window_seconds: int = 60) -> DataFrame:
    """Final per-window counts from all partials: requests, errors, distinct clients."""
    parts = spark.read.parquet(path)
    agg = parts.groupBy("window_start").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.count_distinct("ip").alias("distinct_ips"))
    end = F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(window_seconds))
    return agg.select("window_start", end.alias("window_end"), "requests", "errors", "distinct_ips")
