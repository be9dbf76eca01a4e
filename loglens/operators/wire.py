"""Wire messages: encoding requests as keyed JSON, and decoding them back.

The decode chain mirrors what a scorer does before scoring:
bytes -> text -> JSON fields -> event time -> model schema -> numeric defaults.
Every step is a projection or filter, so batches and streams share it and no
step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.grammar import clf_time, once, strip_protocol
from loglens.schemas import WIRE_FIELDS

_TEXT_FIELDS = ["ip_address", "date_time", "request_type", "request_arg",
                "status_code", "referrer", "user_agent"]

# JSON of one message: text fields as strings, status and size as numbers.
MESSAGE_JSON = T.StructType([T.StructField(n, T.StringType()) for n in WIRE_FIELDS])


def encode_events(events: DataFrame, key_col: str = "line_id") -> DataFrame:
    """``key`` (the key column as decimal UTF-8 text) and ``value`` (8-field JSON).

    Status and size are JSON numbers; nulls are written, never omitted.
    """
    payload = F.struct(
        F.col("ip_address"), F.col("date_time"), F.col("request_type"), F.col("request_arg"),
        F.col("status_code").cast("int").alias("status_code"),
        F.col("response_size").cast("bigint").alias("response_size"),
        F.col("referrer"), F.col("user_agent"))
    keep = [c for c in (key_col,) if c in events.columns]
    return events.select(
        *keep,
        F.col(key_col).cast("string").cast("binary").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"))


def read_message(text: Column) -> Column:
    """The fields of a message's JSON text; null unless the text is one valid JSON object.

    Read as the only element of an array, text with anything before or after the object fails.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(MESSAGE_JSON),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return once(found, lambda messages: F.when(F.size(messages) == 1, messages[0]))


def decode_envelope(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode key and value bytes and read the JSON payload (one parse per row).

    Text fields come back as text (numbers as their JSON text); ``response_size``
    is the whole number when it is one, else null. Invalid JSON or a value that
    is not one object gives nulls in every field. Extra fields are ignored.
    """
    keep = keep if keep is not None else []
    parsed = raw.select(
        *keep,
        F.col("key").cast("string").alias("event_key"),
        F.col("topic").alias("event_topic"),
        F.col("timestamp").alias("event_timestamp"),
        read_message(F.col("value").cast("string")).alias("_m"))
    return parsed.select(
        *keep, "event_key", "event_topic", "event_timestamp",
        *[F.col(f"_m.{n}").alias(n) for n in _TEXT_FIELDS[:4]],
        F.col("_m.status_code").alias("status_code"),
        F.col("_m.response_size").try_cast("bigint").alias("response_size"),
        F.col("_m.referrer").alias("referrer"),
        F.col("_m.user_agent").alias("user_agent"))


EVENT_COLUMNS = ["event_key", "event_topic", "event_timestamp", "ip_address", "date_time",
                 "request_type", "request_arg", "status_code", "response_size", "referrer",
                 "user_agent"]
POSITION = ["topic", "partition", "offset"]


def decode_wire_messages(raw: DataFrame) -> DataFrame:
    """Stored broker messages as keyed flat rows, invalid ones included."""
    d = decode_envelope(raw, keep=POSITION)
    return d.select(*POSITION, "event_key", "event_timestamp", *WIRE_FIELDS)


def parse_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``: the instant named by ``date_time``, null when invalid."""
    return events.withColumn("event_time", clf_time(F.col("date_time")))


def drop_untimed(events: DataFrame) -> DataFrame:
    """Keep messages with a valid event time (late and replayed rows stay).

    Rows are emitted through a generator rather than a filter: a filter would be
    pushed below the decoding projection and parse each message's JSON twice.
    """
    row = F.struct(*[F.col(c) for c in events.columns])
    return events.select(F.inline(F.when(F.col("event_time").isNotNull(), F.array(row))))


def to_model_schema(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rename decoded wire fields to the training log's schema.

    ``path`` drops one trailing protocol token; ``status_text`` is the status as
    text; the envelope key and broker timestamp are dropped.
    """
    keep = keep if keep is not None else [c for c in POSITION if c in events.columns]
    return events.select(
        *keep,
        F.col("ip_address").alias("ip"),
        F.col("event_time").alias("time"),
        F.col("request_type").alias("method"),
        strip_protocol(F.col("request_arg")).alias("path"),
        F.col("status_code").cast("string").alias("status_text"),
        F.col("response_size").alias("size"),
        F.col("referrer"),
        F.col("user_agent"))


def default_numerics(log: DataFrame, status_col: str = "status_text") -> DataFrame:
    """Status as a 32-bit integer (0 when missing or not a whole number); size 0 when null."""
    cols = [c for c in log.columns if c not in (status_col, "status", "size")]
    status = F.coalesce(F.col(status_col).cast("string").try_cast("int"), F.lit(0))
    return log.select(*cols, status.alias("status"),
                      F.coalesce(F.col("size").cast("bigint"), F.lit(0).cast("bigint")).alias("size"))


def add_unix_time(log: DataFrame, time_col: str = "time") -> DataFrame:
    """Whole epoch seconds of the time, rounded down; independent of the session zone."""
    return log.withColumn("unix_time", F.unix_seconds(F.col(time_col)))


MODEL_LOG_COLUMNS = ["ip", "time", "method", "path", "status", "size", "referrer",
                     "user_agent", "unix_time"]


def wire_to_model_log(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded, timed, renamed and defaulted rows: exactly what the scorers score."""
    keep = POSITION if keep is None else keep
    d = decode_envelope(raw, keep=[c for c in keep if c in raw.columns])
    needed = [*keep, "ip_address", "event_time", "request_type", "request_arg", "status_code",
              "response_size", "referrer", "user_agent"]
    timed = drop_untimed(parse_event_time(d).select(*needed))
    m = default_numerics(to_model_schema(timed, keep=keep))
    return add_unix_time(m).select(*keep, *MODEL_LOG_COLUMNS)
