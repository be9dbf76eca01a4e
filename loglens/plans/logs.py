"""Jobs on raw log lines and on the labelled log as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.grammar import clf_time, strip_protocol, trimmed
from loglens.operators import parsing, render, wire
from loglens.operators.ordering import with_positions
from loglens.plans._io import out_folder, table
from loglens.schemas import LABELLED_COLUMNS, REQUEST_COLUMNS
from loglens.sources.csv import read_labelled_csv, write_labelled_csv
from loglens.sources.logs import trim_lines, write_log_lines
from loglens.sources.topic import as_envelopes, publish_to_folder

REPLAY_OFFSET = "+0330"


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines trimmed of surrounding white space, with file and position."""
    return trim_lines(table(spark, tables_dir, "log_lines")).select("line_id", "source", "line")


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request rows of every line the training grammar matches."""
    return parsing.parse_access_log(table(spark, tables_dir, "log_lines"))


def parse_wire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight wire fields of every line the wire grammar matches."""
    return parsing.parse_wire_events(table(spark, tables_dir, "log_lines"))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write unusable lines with their reason to their own table and return them."""
    bad = parsing.quarantine_malformed_lines(table(spark, tables_dir, "log_lines"))
    path = out_folder(spark, out_dir, "quarantine")
    bad.select("line_id", "source", "value", "reason").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def render_access_log(spark: SparkSession, tables_dir: str, offset: str = "+0000") -> DataFrame:
    """Labelled requests as combined-format lines at a fixed offset."""
    return render.render_access_log(table(spark, tables_dir, "labelled_requests"), offset)


def export_log_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    offset: str = REPLAY_OFFSET) -> DataFrame:
    """Write the labelled log without labels as a text log in time order; read it back."""
    log = table(spark, tables_dir, "labelled_requests")
    lines = log.select("time", render.render_line(offset).alias("line"))
    path = out_folder(spark, out_dir, "replay-log")
    write_log_lines(lines, path, order_by=["time"])
    return spark.read.text(path).select(F.col("value").alias("line"))


def strip_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled log without its two label columns."""
    return table(spark, tables_dir, "labelled_requests").select(*REQUEST_COLUMNS)


def add_unix_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled log with whole epoch seconds of each request."""
    return wire.add_unix_time(table(spark, tables_dir, "labelled_requests"))


def order_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled row with its position 1..N in time order."""
    log = table(spark, tables_dir, "labelled_requests")
    ties = [F.col(c).asc_nulls_first() for c in LABELLED_COLUMNS if c != "time"]
    ranked = with_positions(log, order=[F.col("time")] + ties, out_col="position")
    return ranked.select("position", *LABELLED_COLUMNS)


PREVIEW_ORDER = ["time", "ip", "method", "path", "status", "size", "referrer", "user_agent",
                 "anomalous", "category"]


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A repeatable first ``n`` rows: a top-n by a total order (per-partition top-n, then merge)."""
    log = table(spark, tables_dir, "labelled_requests")
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = log.orderBy(*order).limit(n)
    # At most n rows: numbering them in one task is bounded by the limit.
    pos = F.row_number().over(Window.orderBy(*order))
    return top.select(pos.cast("int").alias("position"), *LABELLED_COLUMNS)


def labelled_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labelled log as CSV with a header and read it back with the declared schema."""
    log = table(spark, tables_dir, "labelled_requests")
    path = out_folder(spark, out_dir, "labelled-csv")
    write_labelled_csv(log, path)
    return read_labelled_csv(spark, path)


def render_parse_round_trip(spark: SparkSession, tables_dir: str, offset: str = REPLAY_OFFSET) -> DataFrame:
    """Render every labelled row as a line and parse it back with the training grammar."""
    lines = render.render_access_log(table(spark, tables_dir, "labelled_requests"), offset)
    return parsing.parse_access_log(lines, value_col="line", keep=[])


def training_wire_feature_parity(spark: SparkSession, tables_dir: str, offset: str = REPLAY_OFFSET) -> DataFrame:
    """Compare the training path and the wire path row by row on rendered lines.

    Both paths run side by side on each row (parse, encode to JSON, decode, clean), so no join or
    row id is needed. Every step is a column of its own, emitted by a generator: the optimizer
    would otherwise repeat a whole path for each field that is compared.
    """
    def step(rows: DataFrame, **columns: Column) -> DataFrame:
        return rows.select(F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))

    t, w, d = F.col("t"), F.col("w"), F.col("d")
    lines = step(table(spark, tables_dir, "labelled_requests"), line=trimmed(render.render_line(offset)))
    parsed = step(lines, t=parsing.training_request(F.col("line")), w=parsing.wire_event(F.col("line")))
    decoded = step(parsed, t=t, w=w, d=wire.read_message(F.to_json(w, {"ignoreNullFields": "false"})))
    timed = step(decoded, t=t, w=w, d=d, w_time=clf_time(d["date_time"]))
    t_vals = [t["ip"], t["method"], t["path"], t["status"], F.coalesce(t["size"], F.lit(0).cast("bigint")),
              t["referrer"], t["user_agent"], F.unix_seconds(t["time"])]
    w_vals = [d["ip_address"], d["request_type"], strip_protocol(d["request_arg"]),
              F.coalesce(d["status_code"].try_cast("int"), F.lit(0)),
              F.coalesce(d["response_size"].try_cast("bigint"), F.lit(0).cast("bigint")),
              d["referrer"], d["user_agent"], F.unix_seconds("w_time")]
    same = F.lit(True)
    for a, b in zip(t_vals, w_vals):
        same = same & a.eqNullSafe(b)
    t_ok = t.isNotNull() & t["time"].isNotNull()
    w_ok = w.isNotNull() & F.col("w_time").isNotNull()
    rows = step(timed, t_ok=t_ok, w_ok=w_ok, same=same)
    return rows.agg(
        F.count_if(F.col("t_ok") & F.col("w_ok")).alias("rows_compared"),
        F.count_if(~F.col("t_ok") & ~F.col("w_ok")).alias("rows_unparsed"),
        F.count_if((F.col("t_ok") != F.col("w_ok")) | (F.col("t_ok") & F.col("w_ok") & ~F.col("same")))
        .alias("rows_differing"))


def publish_log_to_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         topic: str = "access-log") -> DataFrame:
    """Parse lines with the wire grammar, encode keyed JSON messages and publish them
    to a message folder; return ``line_id, key, value`` of what was published."""
    events = parsing.parse_wire_events(table(spark, tables_dir, "log_lines"))
    messages = wire.encode_events(events, key_col="line_id")
    path = out_folder(spark, out_dir, "topic")
    publish_to_folder(as_envelopes(messages, topic), path)
    return messages.select("line_id", "key", "value")
