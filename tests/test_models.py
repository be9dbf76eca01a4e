"""Classifier artifacts: fit, save, refuse overwrite, load, identical scores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.operators import models

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
LABELLED = ("ip string, time timestamp, method string, path string, status int, size long, "
            "referrer string, user_agent string, anomalous int, category string")


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for i in range(600):
        bad = i % 5 == 0
        rows.append((f"10.0.0.{i % 9}", T0 + dt.timedelta(seconds=i), "GET", f"/p{i % 4}",
                     500 if bad else 200, 100 + i % 50, "-", "a", int(bad),
                     ("error_spike" if i % 10 == 0 else "ddos") if bad else "not anomalous"))
    return spark.createDataFrame(rows, LABELLED)


def test_forest_learns_separable_label_and_round_trips(spark, labelled, scratch):
    fit = models.fit_feature_stages(labelled, "anomalous")
    art = models.fit_classifier("rf_binary", fit, models.training_rows(fit, labelled))
    assert models.class_names_of(art) == ["0", "1"]
    path = scratch("rf")
    models.save_artifact(art, path)
    with pytest.raises(Exception):
        models.save_artifact(art, path)
    loaded = models.load_artifact(path)
    a = models.score(art, labelled).select("prediction", "probability", "class").collect()
    b = models.score(loaded, labelled).select("prediction", "probability", "class").collect()
    assert a == b
    scored = models.score(art, labelled)
    wrong = scored.filter(F.col("prediction") != F.col("anomalous").cast("double")).count()
    assert wrong == 0
    for r in scored.select("probability").collect():
        assert abs(sum(r.probability) - 1) < 1e-6


def test_multiclass_classes_come_from_training_rows(spark, labelled):
    fit = models.fit_feature_stages(labelled, "category")
    assert fit.classes == ["not anomalous", "ddos", "error_spike"]
    art = models.fit_classifier("lr_multiclass", fit, models.training_rows(fit, labelled))
    out = models.score(art, labelled)
    assert set(r["class"] for r in out.select("class").distinct().collect()) <= set(fit.classes)


def test_boosted_trees_reject_three_classes(spark, labelled):
    fit = models.fit_feature_stages(labelled, "category")
    with pytest.raises(ValueError):
        models.fit_classifier("gbt_binary", fit, models.training_rows(fit, labelled))


def test_unseen_values_score_without_error(spark, labelled):
    fit = models.fit_feature_stages(labelled, "anomalous")
    art = models.fit_classifier("mlp_binary", fit, models.training_rows(fit, labelled))
    probe = labelled.limit(3).withColumn("ip", F.lit("never.seen")).withColumn("size", F.lit(None).cast("long"))
    assert models.score(art, probe).count() == 3
