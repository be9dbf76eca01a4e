"""Jobs that watch models and traffic in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import evaluation, models, parsing, wire
from loglens.operators.features import CATEGORICAL_FIELDS
from loglens.operators.ordering import with_positions, with_running_totals
from loglens.plans._io import table
from loglens.plans.training import saved_or_trained
from loglens.session import materialize
from loglens.streaming.jobs import windowed_traffic_counts

#: Longest pause between two requests of one incident, in seconds.
INCIDENT_GAP = 600


def tune_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold with the best F1 of each binary model; of equally good ones the highest."""
    keys = evaluation.MODEL_KEYS
    scores = table(spark, tables_dir, "model_scores").filter(evaluation.is_binary() & F.col("label").isin(0, 1))
    counts = materialize(evaluation.score_counts(scores))
    below = with_running_totals(counts, ["score"], {"pos_below": "pos", "neg_below": "neg"}, keys, inclusive=False)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    tp, fp = F.col("p") - F.col("pos_below"), F.col("n") - F.col("neg_below")
    rated = below.join(totals, keys).select(
        *keys, F.struct(F.try_divide(2 * tp, tp + fp + F.col("p")).alias("f1"), F.col("score").alias("threshold"),
                        F.try_divide(tp, tp + fp).alias("precision"),
                        F.coalesce(F.try_divide(tp, F.col("p")), F.lit(0.0)).alias("recall")).alias("r"))
    best = rated.groupBy(*keys).agg(F.max("r").alias("r"))
    return best.select(*keys, "r.threshold", "r.precision", "r.recall", "r.f1")


def group_incidents(spark: SparkSession, tables_dir: str, gap: int = INCIDENT_GAP) -> DataFrame:
    """Detected anomalies of one model and type folded into incidents without a pause over ``gap`` seconds.

    Requests of one ``gap``-long stretch of time always belong together, so they are summed up
    first and only the stretches are put in order.
    """
    report = evaluation.anomaly_report(table(spark, tables_dir, "model_scores"), table(spark, tables_dir, "model_classes"))
    keys = ["run_id", "model", "type"]
    stretch = F.floor(F.unix_micros("time") / (gap * 1_000_000))
    parts = report.groupBy(*keys, stretch.alias("stretch")).agg(
        F.min("time").alias("started"), F.max("time").alias("ended"), F.count(F.lit(1)).alias("requests"))
    order = Window.partitionBy(*keys).orderBy("stretch")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    numbered = parts.withColumn("new", (F.coalesce(pause, F.lit(0)) > gap * 1_000_000).cast("int")).withColumn(
        "incident", F.sum("new").over(order))
    return numbered.groupBy(*keys, "incident").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("requests").alias("requests")).drop("incident")


def replay_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of broker time: messages, replays, and how far event time lies from broker time in seconds."""
    raw = table(spark, tables_dir, "wire_messages")
    timed = wire.drop_untimed(wire.parse_event_time(wire.decode_envelope(raw, keep=["topic", "key", "value", "timestamp"])).select(
        "topic", "key", "value", "timestamp", "event_time"))
    hour = F.date_trunc("hour", "timestamp")
    micros = F.unix_micros("event_time") - F.unix_micros("timestamp")
    messages = timed.withColumns({"hour": hour, "micros": micros})
    # Of equal messages the earliest is the original, so an hour's replays are its messages less its originals.
    originals = messages.groupBy("topic", "key", "value").agg(F.min("hour").alias("hour")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("originals"))
    placed = with_positions(messages.select("hour", "micros"), ["micros"], ["hour"])
    sums = placed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("messages"), F.min("micros").alias("lo"), F.avg("micros").alias("mean"), F.max("micros").alias("hi"))
    middle = F.col("position").between(F.floor((F.col("messages") + 1) / 2), F.ceil((F.col("messages") + 1) / 2))
    medians = placed.join(sums.select("hour", "messages"), "hour").filter(middle).groupBy("hour").agg(F.avg("micros").alias("median"))
    seconds = lambda c: (F.col(c) / 1e6).alias({"lo": "min_lag", "mean": "mean_lag", "median": "median_lag", "hi": "max_lag"}[c])
    return sums.join(medians, "hour").join(originals, "hour", "left").select(
        "hour", "messages", (F.col("messages") - F.coalesce("originals", F.lit(0))).alias("replayed"),
        *[seconds(c) for c in ("lo", "mean", "median", "hi")])


def vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and field, the live requests whose value the labelled log does not have."""
    def long(log: DataFrame, *keep) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in CATEGORICAL_FIELDS])
        return log.select(*keep, F.inline(pairs))

    live = long(wire.wire_to_model_log(table(spark, tables_dir, "wire_messages"), keep=[]), F.to_date("time").alias("day"))
    counted = live.groupBy("day", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    known = long(table(spark, tables_dir, "labelled_requests")).distinct().withColumn("known", F.lit(True))
    unseen = F.col("known").isNull()
    return counted.join(known, ["field", "value"], "left").groupBy("day", "field").agg(
        F.sum("n").alias("requests"), F.sum(F.when(unseen, F.col("n")).otherwise(0)).alias("unseen_requests"),
        F.count_if(unseen & F.col("value").isNotNull()).alias("unseen_values"))


def flagged_by_client(spark: SparkSession, tables_dir: str, out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Per client address and hour, the requests of the raw log and how many the binary forest flags.

    Without ``model_path`` a forest is trained on the labelled log and saved first.
    """
    artifact = models.load_artifact(saved_or_trained(spark, tables_dir, "rf_binary", model_path, out_dir))
    requests = parsing.parsed_requests(table(spark, tables_dir, "log_lines")).withColumn("size", F.coalesce("size", F.lit(0).cast("bigint")))
    return models.score(artifact, requests, keep=["ip", "time"]).groupBy("ip", F.date_trunc("hour", "time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("prediction") == 1).alias("flagged"))


def error_burst_windows(spark: SparkSession, tables_dir: str, multiple: int = 3, out_dir: str | None = None) -> DataFrame:
    """One-minute windows of the message stream with over ``multiple`` times the trailing hour's mean of errors.

    Every window hands its errors to the 60 windows after it, which add them up; windows
    without rows count as free of errors.
    """
    counts = windowed_traffic_counts(spark, tables_dir, 60, out_dir).select("window_start", "window_end", "errors").filter("errors > 0")
    later = F.explode(F.sequence(F.lit(1), F.lit(60)))
    before = counts.select("window_start", "errors", later.alias("k")).groupBy(
        F.timestamp_seconds(F.unix_seconds("window_start") + 60 * F.col("k")).alias("window_start")).agg(F.sum("errors").alias("trailing"))
    trailing = F.coalesce("trailing", F.lit(0))
    return counts.join(before, "window_start", "left").filter(60 * F.col("errors") > multiple * trailing).select(
        "window_start", "window_end", "errors", (trailing / 60).alias("trailing_mean"))
