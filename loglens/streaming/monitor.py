"""A live log monitor: one job publishes new access-log lines to a topic, another scores the topic.

Both run until they are stopped, know nothing of each other but the topic, and go on from their
own checkpoints when started again. Every flagged line is stored once, also when the broker
delivers it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import models, parsing, wire
from loglens.plans._io import out_folder
from loglens.plans.training import saved_or_trained
from loglens.sources.tables import make_folder, read_table_stream
from loglens.sources.topic import Topic
from loglens.streaming import pipelines as P

FLAGGED_SCHEMA = ("line_id bigint, ip string, time timestamp, method string, path string, status int, size bigint, "
                  "referrer string, user_agent string, unix_time bigint, prediction double")


@dataclass(frozen=True)
class LogMonitor:
    """The two jobs around ``topic``; ``folder`` holds their checkpoints and the table of flagged requests."""

    topic: Topic
    folder: str

    def start_publisher(self, lines: DataFrame, trigger: str = "0 seconds") -> StreamingQuery:
        """Publish each parsable line of a stream of ``line_id, value`` as a keyed message."""
        messages = wire.encode_events(parsing.parse_wire_events(lines), key_col="line_id")
        return self.topic.publish(messages, f"{self.folder}/publisher", "log_publisher", trigger)

    def start_scorer(self, spark: SparkSession, model_path: str, per_trigger: int | None = None,
                     trigger: str = "0 seconds") -> StreamingQuery:
        """Score the topic with a saved binary model and append the flagged requests to the table.

        Messages whose key is no line number are passed over.
        """
        table = f"{self.folder}/flagged"
        make_folder(spark, table)

        def append(batch: DataFrame, batch_id: int) -> None:
            # A batch that runs again replaces its own folder; lines of earlier batches are left out.
            new = batch.dropDuplicates(["line_id"]).persist()
            first, last = new.agg(F.min("line_id"), F.max("line_id")).first()
            if first is not None:
                stored = self._stored(batch.sparkSession).filter(
                    (F.col("batch") < batch_id) & F.col("line_id").between(first, last)).select("line_id")
                new.join(stored, "line_id", "left_anti").write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
            new.unpersist()

        flagged = P.flagged_binary(self.topic.read(spark, per_trigger), models.load_artifact(model_path))
        rows = flagged.select(F.col("event_key").try_cast("bigint").alias("line_id"), *flagged.columns[1:]).filter(
            F.col("line_id").isNotNull())
        return (rows.writeStream.queryName("log_scorer").foreachBatch(append).trigger(processingTime=trigger)
                .option("checkpointLocation", f"{self.folder}/scorer").start())

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{FLAGGED_SCHEMA}, batch bigint").parquet(f"{self.folder}/flagged")

    def flagged(self, spark: SparkSession) -> DataFrame:
        """The flagged requests so far, one row a line."""
        return self._stored(spark).drop("batch")


def live_log_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_path: str | None = None,
                     servers: str | None = None, topic: str = "access-log", files_per_batch: int = 64,
                     until_stopped: bool = False) -> DataFrame:
    """Publish the access log and score it at the same time; return the requests that the binary forest flags.

    Messages go to ``topic`` on the broker ``servers`` if given, else to a message folder. By default both
    jobs end once all lines are scored; with ``until_stopped`` they wait for new ones until one of
    them is stopped or fails. Another call with the same ``out_dir`` goes on where they ended. Without
    ``model_path``, a forest is trained on the labelled log and saved first.
    """
    base = out_folder(spark, out_dir, "log-monitor")
    model = saved_or_trained(spark, tables_dir, "rf_binary", model_path, f"{base}/model")
    monitor = LogMonitor(Topic(topic, servers, None if servers else f"{base}/topic"), base)
    jobs = []
    try:
        jobs.append(monitor.start_publisher(read_table_stream(spark, tables_dir, "log_lines", files_per_batch)))
        jobs.append(monitor.start_scorer(spark, model))
        if until_stopped:
            spark.streams.awaitAnyTermination()
        for job in jobs:  # the publisher first: what it has published is then there to be scored
            job.processAllAvailable()
    finally:
        for job in jobs:
            job.stop()
    return monitor.flagged(spark)
