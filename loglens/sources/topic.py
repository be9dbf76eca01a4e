"""Message topics: a Kafka topic, or a folder of envelope files standing in for one.

A message folder holds Parquet files with the broker envelope schema (key, value,
topic, partition, offset, timestamp, timestampType), so every job downstream of
the source is the same whether messages come from a broker or from files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.schemas import ENVELOPE
from loglens.sources.tables import make_folder


def kafka_source_options(servers: str, topic: str, starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic, earliest offset by default."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "true"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_topic(spark: SparkSession, servers: str | None = None, topic: str | None = None,
               folder: str | None = None, starting_offsets: str = "earliest",
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic and deliver envelope rows as a stream.

    With ``servers`` and ``topic`` this reads Kafka (the connector must be on the
    classpath). With ``folder`` it streams a message folder; a file source has no
    offsets to seek, so it always starts from the earliest file.
    """
    if servers:
        if not topic:
            raise ValueError("a topic is required with bootstrap servers")
        return (spark.readStream.format("kafka")
                .options(**kafka_source_options(servers, topic, starting_offsets,
                                                max_offsets_per_trigger))
                .load())
    if not folder:
        raise ValueError("give either bootstrap servers and a topic, or a message folder")
    if starting_offsets != "earliest":
        raise ValueError("a message folder is always read from the earliest file")
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def as_envelopes(messages: DataFrame, topic: str, partitions_col: str | None = None,
                 offset_col: str = "line_id") -> DataFrame:
    """Wrap ``key, value`` messages into envelope rows for a message folder.

    The offset comes from a caller column (unique and increasing in the source),
    the partition from ``partitions_col`` or 0, and the timestamp is the write time.
    """
    part = F.col(partitions_col).cast("int") if partitions_col else F.lit(0)
    return messages.select(
        F.col("key"), F.col("value"), F.lit(topic).alias("topic"), part.alias("partition"),
        F.col(offset_col).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publish_to_folder(envelopes: DataFrame, folder: str, mode: str = "append") -> None:
    """Append envelope rows to a message folder, one file set per call."""
    envelopes.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields]) \
        .write.mode(mode).parquet(folder)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``key, value`` rows to a Kafka topic (batch write)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


@dataclass(frozen=True)
class Topic:
    """A live topic to publish to and to read from: ``name`` on the broker ``servers``, else a message ``folder``."""

    name: str
    servers: str | None = None
    folder: str | None = None

    def __post_init__(self) -> None:
        if bool(self.servers) == bool(self.folder):
            raise ValueError("give either bootstrap servers or a message folder")

    def read(self, spark: SparkSession, per_trigger: int | None = None) -> DataFrame:
        """All messages from the earliest on, as a stream; ``per_trigger`` bounds a micro-batch (offsets or files)."""
        if self.servers:
            return read_topic(spark, self.servers, self.name, max_offsets_per_trigger=per_trigger)
        make_folder(spark, self.folder)  # so that a reader may start before the first message
        return read_topic(spark, folder=self.folder, max_files_per_trigger=per_trigger)

    def publish(self, messages: DataFrame, checkpoint: str, name: str | None = None,
                trigger: str = "0 seconds") -> StreamingQuery:
        """Publish a stream of ``line_id, key, value`` until stopped; a restart goes on from ``checkpoint``.

        A message folder gets every message once. A broker may get those of an interrupted
        micro-batch again, so its readers must expect repeated keys.
        """
        if self.servers:
            writer = messages.select("key", "value").writeStream.format("kafka").options(
                **{"kafka.bootstrap.servers": self.servers, "topic": self.name})
        else:
            writer = as_envelopes(messages, self.name).writeStream.format("parquet").option("path", self.folder)
        writer = writer.outputMode("append").option("checkpointLocation", checkpoint).trigger(processingTime=trigger)
        return (writer.queryName(name) if name else writer).start()
