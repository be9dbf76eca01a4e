"""Metric jobs on small inputs with known answers."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors

from loglens.operators import evaluation as ev

SCORES = "score_id long, run_id string, model string, time timestamp, label double, prediction double, probability array<double>"


def _scores(spark, pairs, model="m_binary"):
    rows = [(i, "r1", model, None, float(lab), float(pred), [1 - s, s])
            for i, (lab, pred, s) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCORES)


AUC_ROWS = [(1, .9), (1, .6), (0, .6), (1, .3), (0, .3), (0, .1), (0, .1), (0, .1)]


def test_exact_auc_with_ties(spark):
    s = _scores(spark, [(lab, int(sc > .5), sc) for lab, sc in AUC_ROWS])
    r = ev.area_under_roc(s).first()
    assert (r.positives, r.negatives) == (3, 5)
    assert r.auc == pytest.approx(13 / 15)
    assert ev.area_under_roc_binned(s).first().auc == pytest.approx(13 / 15)


def test_binary_counts_and_metrics(spark):
    s = _scores(spark, [(lab, int(sc > .5), sc) for lab, sc in AUC_ROWS])
    c = ev.confusion_counts(s).first()
    assert (c.tp, c.tn, c.fp, c.fn) == (2, 4, 1, 1)
    m = ev.binary_metrics(s).first()
    assert m.accuracy == pytest.approx(3 / 4)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3) and m.f1 == pytest.approx(2 / 3)


def test_zero_denominators_give_zero(spark):
    s = _scores(spark, [(1, 0, .2), (0, 0, .1)])
    m = ev.binary_metrics(s).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_auc_null_when_one_class_absent(spark):
    s = _scores(spark, [(0, 0, .2), (0, 0, .1)])
    assert ev.area_under_roc(s).first().auc is None


def test_multiclass_weighted_metrics(spark):
    pairs = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 0), (2, 0), (2, 1)]
    s = _scores(spark, [(a, b, .5) for a, b in pairs], model="m_multiclass")
    r = ev.multiclass_metrics(s).first()
    assert r.accuracy == pytest.approx(1 / 2)
    assert r.weighted_precision == pytest.approx(23 / 60)
    assert r.weighted_recall == pytest.approx(1 / 2)
    assert r.weighted_f1 == pytest.approx(13 / 30)


def test_exact_auc_agrees_with_mllib_and_binned_within_tolerance(spark):
    rnd = random.Random(1)
    pairs = []
    for _ in range(6000):
        lab = rnd.random() < 0.3
        s = round(min(1.0, max(0.0, rnd.gauss(0.6 if lab else 0.4, 0.2))), 4)
        pairs.append((int(lab), int(s > .5), s))
    s = _scores(spark, pairs)
    exact = ev.area_under_roc(s).first().auc
    vec = spark.createDataFrame([(float(a), Vectors.dense([1 - c, c])) for a, _, c in pairs],
                                ["label", "rawPrediction"])
    mllib = BinaryClassificationEvaluator(numBins=0).evaluate(vec)
    assert exact == pytest.approx(mllib, abs=1e-9)
    binned = ev.area_under_roc_binned(s).first().auc
    assert abs(binned - exact) <= 0.02


def test_class_names_filter_and_distribution(spark):
    s = spark.createDataFrame([
        (1, "r", "rf_multiclass", None, 0.0, 0.0, [1.0, 0.0]),
        (2, "r", "rf_multiclass", None, 0.0, 2.0, [0.0, 1.0]),
        (3, "r", "rf_multiclass", None, 2.0, 5.0, [0.0, 1.0]),
        (4, "r", "rf_binary", None, 1.0, 1.0, [0.2, 0.8]),
    ], SCORES)
    classes = spark.createDataFrame(
        [("r", "rf_multiclass", 0, "not anomalous"), ("r", "rf_multiclass", 2, "ddos"),
         ("r", "rf_multiclass", 2, "ddos"), ("r", "rf_binary", 0, "0"), ("r", "rf_binary", 1, "1")],
        "run_id string, model string, class_index int, class_name string")
    names = {r.score_id: (r.true_class, r.predicted_class) for r in ev.name_predictions(s, classes).collect()}
    assert names == {1: ("not anomalous", "not anomalous"), 2: ("not anomalous", "ddos"),
                     3: ("ddos", None), 4: ("1", "1")}
    assert [r.score_id for r in ev.filter_anomalies_multiclass(s, classes).collect()] == [2]
    assert sorted(r.score_id for r in ev.anomaly_report(s, classes, keep_unnamed=True).collect()) == [2, 3]
    dist = {(r.model, r["class"]): r.rows for r in ev.prediction_distribution(s, classes).collect()}
    assert dist == {("rf_multiclass", "not anomalous"): 1, ("rf_multiclass", "ddos"): 1,
                    ("rf_multiclass", None): 1, ("rf_binary", "1"): 1}


def test_distribution_is_ordered_by_class_name(spark):
    classes = spark.createDataFrame([("r", "rf_multiclass", i, n) for i, n in enumerate(["z", "a", "m"])],
                                    "run_id string, model string, class_index int, class_name string")
    scores = spark.createDataFrame([(i, "r", "rf_multiclass", None, 0.0, float(i % 4), [1.0]) for i in range(40)],
                                   "score_id long, run_id string, model string, time timestamp, label double, "
                                   "prediction double, probability array<double>")
    assert [r["class"] for r in ev.prediction_distribution(scores, classes).collect()] == [None, "a", "m", "z"]


def test_unmapped_labels_lists_categories_a_model_cannot_name(spark):
    labelled = spark.createDataFrame([("ddos",), ("not anomalous",), ("Ddos",), ("ddos",)], "category string")
    classes = spark.createDataFrame(
        [("r", "rf_multiclass", 0, "not anomalous"), ("r", "rf_multiclass", 1, "ddos"),
         ("r", "lr_multiclass", 0, "not anomalous"), ("r", "rf_binary", 0, "0")],
        "run_id string, model string, class_index int, class_name string")
    got = sorted((r.model, r.category) for r in ev.unmapped_labels(labelled, classes).collect())
    assert got == [("lr_multiclass", "Ddos"), ("lr_multiclass", "ddos"), ("rf_multiclass", "Ddos")]


def test_binned_area_holds_with_two_heavy_adjacent_scores(spark):
    light = [("r", "rf_binary", float(i % 2), [1 - i / 2002, i / 2002]) for i in range(2002) if i not in (1000, 1001)]
    heavy = [("r", "rf_binary", 0.0, [1 - 1000 / 2002, 1000 / 2002])] * 20_000 + [
        ("r", "rf_binary", 1.0, [1 - 1001 / 2002, 1001 / 2002])] * 20_000
    scores = spark.createDataFrame(light + heavy, "run_id string, model string, label double, probability array<double>")
    exact = ev.area_under_roc(scores).first()["auc"]
    assert exact > 0.9
    assert abs(ev.area_under_roc_binned(scores).first()["auc"] - exact) < 0.02
