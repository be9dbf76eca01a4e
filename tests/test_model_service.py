"""Scoring quality on labelled messages, and retraining with them."""

from pyspark.sql import functions as F

from loglens.operators import models, wire
from loglens.plans import training
from loglens.sources.tables import read_table
from loglens.streaming.jobs import measure_stream_scoring


def test_retrained_model_is_compared_promoted_and_used(spark, sf001, scratch):
    folder = scratch("service")
    rows = {r.model: r for r in training.retrain_and_promote(spark, sf001, folder).collect()}
    current, retrained = rows["current"], rows["retrained"]
    assert (current.tp + current.fn, current.tn + current.fp) == (retrained.tp + retrained.fn, retrained.tn + retrained.fp)
    assert retrained.promoted == (retrained.f1 > current.f1) and current.promoted != retrained.promoted

    messages = read_table(spark, sf001, "labelled_messages")
    timed = wire.wire_to_model_log(messages, keep=["category"]).count()
    assert 0.1 * timed < sum(current[c] for c in ("tp", "tn", "fp", "fn")) < 0.3 * timed

    shares = {r.category: r for r in measure_stream_scoring(spark, sf001, model_path=folder).collect()}
    served = models.load_artifact(training.model_in_service(spark, folder))
    scores = models.score(served, wire.wire_to_model_log(messages, keep=["category"]), keep=["category"])
    want = {r.category: (r.scored, r.flagged) for r in scores.groupBy("category").agg(
        F.count("*").alias("scored"), F.count_if(F.col("prediction") == 1).alias("flagged")).collect()}
    assert {c: (r.scored, r.flagged) for c, r in shares.items() if r.scored} == want
    assert {c: r.messages for c, r in shares.items()} == {r[0]: r[1] for r in messages.groupBy("category").count().collect()}
    assert all(r.flagged_share == (r.flagged / r.scored if r.scored else 0) for r in shares.values())
