"""Jobs that train, save, load and apply classifiers."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.draws import uniform_real
from loglens.operators import bursts, evaluation, features, models, parsing, wire
from loglens.plans._io import out_folder, table
from loglens.schemas import LABELLED_COLUMNS
from loglens.session import materialize
from loglens.sources.tables import path_exists

BINARY_MODELS = ["rf_binary", "lr_binary", "gbt_binary", "mlp_binary"]
MULTICLASS_MODELS = ["rf_multiclass", "lr_multiclass", "mlp_multiclass"]
SPLIT_SEED = 42
#: What the burst-aware forest sees besides the eight features of a request.
BURST_INPUTS = ["requests_60s", "errors_60s"]


def _split(labelled: DataFrame, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """Training and test rows with their ``copy`` numbers, split once and stored for all steps that read them."""
    tagged = materialize(features.split_train_test(labelled, seed=seed, copy_col="copy"))
    return tagged.filter("part = 'train'").drop("part"), tagged.filter("part = 'test'").drop("part")


def _target(name: str) -> str:
    return "anomalous" if name.endswith("_binary") else "category"


def unknown_test_categories(train: DataFrame, test: DataFrame) -> list[str]:
    """Test categories the label index (fitted on train) cannot name (a bounded list)."""
    missing = (test.select("category").distinct()
               .join(train.select("category").distinct(), "category", "left_anti"))
    return sorted(r[0] for r in missing.collect())


def train_model(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None = None,
                overwrite: bool = False) -> tuple[DataFrame, str]:
    """Fit features on the training part and one classifier; save it; score the test part.

    Returns the held-out predictions and the artifact path.
    """
    labelled = table(spark, tables_dir, "labelled_requests")
    train, test = _split(labelled)
    target = _target(name)
    if target == "category":
        unknown = unknown_test_categories(train, test)
        if unknown:
            raise ValueError(f"test categories unknown to the label index: {unknown}")
    fit = models.fit_feature_stages(train, target)
    rows = models.training_rows(fit, train)
    artifact = models.fit_classifier(name, fit, rows)
    rows.unpersist()
    path = out_folder(spark, out_dir, f"model-{name}")
    models.save_artifact(artifact, path, overwrite)
    return models.test_predictions(artifact, fit, test), path


def _trainer(name: str):
    def job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
        return train_model(spark, tables_dir, name, out_dir)[0]
    job.__name__ = f"train_{name}"
    job.__doc__ = f"Train the {name.replace('_', ' ')} model, save it and score the held-out rows."
    return job


train_rf_binary = _trainer("rf_binary")
train_lr_binary = _trainer("lr_binary")
train_gbt_binary = _trainer("gbt_binary")
train_mlp_binary = _trainer("mlp_binary")
train_rf_multiclass = _trainer("rf_multiclass")
train_lr_multiclass = _trainer("lr_multiclass")
train_mlp_multiclass = _trainer("mlp_multiclass")


def _fit_all(spark: SparkSession, tables_dir: str, names: list[str], out_dir: str | None):
    labelled = table(spark, tables_dir, "labelled_requests")
    train, test = _split(labelled)
    target = _target(names[0])
    if target == "category":
        unknown = unknown_test_categories(train, test)
        if unknown:
            raise ValueError(f"test categories unknown to the label index: {unknown}")
    fit = models.fit_feature_stages(train, target)
    base = out_folder(spark, out_dir, f"{target}-models")

    rows = models.training_rows(fit, train)

    def fit_and_save(name: str):
        artifact = models.fit_classifier(name, fit, rows)
        models.save_artifact(artifact, f"{base}/{name}")
        return name, artifact

    # Each fit is a chain of small iterative jobs; submitting the fits from
    # parallel threads lets the scheduler overlap them instead of idling cores.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        fitted = list(pool.map(fit_and_save, names))
    rows.unpersist()
    preds = None
    for name, artifact in fitted:
        p = models.test_predictions(artifact, fit, test).select(
            F.lit(name).alias("model"), "label", "prediction", "probability")
        preds = p if preds is None else preds.unionByName(p)
    return preds, base


def train_binary_classifiers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four binary classifiers: fit, save, evaluate on the held-out fifth, write the comparison."""
    preds, base = _fit_all(spark, tables_dir, BINARY_MODELS, out_dir)
    preds = materialize(preds)
    counts = evaluation.metrics_from_counts(evaluation.confusion_counts(preds, ["model"]), ["model"])
    auc = evaluation.area_under_roc_exact(evaluation.score_counts(preds, ["model"]), ["model"])
    table_ = counts.join(auc.select("model", "auc"), "model", "left").select(
        "model", "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1", "auc")
    table_.write.mode("errorifexists").parquet(f"{base}/comparison")
    return spark.read.parquet(f"{base}/comparison")


def train_multiclass_classifiers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three seven-class classifiers: fit, save, evaluate on the held-out fifth, write the comparison."""
    preds, base = _fit_all(spark, tables_dir, MULTICLASS_MODELS, out_dir)
    preds = materialize(preds)
    pairs = preds.groupBy("model", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    metrics = evaluation.multiclass_metrics_from_pairs(pairs, ["model"])
    predicted = preds.groupBy("model").agg(F.count_distinct("prediction").cast("int").alias("predicted_classes"))
    table_ = metrics.join(predicted, "model").select(
        "model", F.col("rows").alias("test_rows"), "accuracy", "weighted_precision",
        "weighted_recall", "weighted_f1", "predicted_classes")
    table_.write.mode("errorifexists").parquet(f"{base}/comparison")
    return spark.read.parquet(f"{base}/comparison")


def model_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the binary forest as one artifact, load it, and compare predictions on every row."""
    labelled = table(spark, tables_dir, "labelled_requests")
    train, _ = _split(labelled)
    fit = models.fit_feature_stages(train, "anomalous")
    rows = models.training_rows(fit, train)
    fitted = models.fit_classifier("rf_binary", fit, rows)
    rows.unpersist()
    path = out_folder(spark, out_dir, "model-round-trip")
    models.save_artifact(fitted, path)
    try:
        models.save_artifact(fitted, path)
    except Py4JJavaError as refusal:  # an existing artifact is refused without overwrite, as intended
        if "already exists" not in str(refusal.java_exception):
            raise
    else:
        raise RuntimeError("saving over an existing artifact must fail without overwrite")
    loaded = models.load_artifact(path)
    a = models.score(fitted, labelled, keep=LABELLED_COLUMNS).select(
        *LABELLED_COLUMNS, F.col("prediction").alias("p1"), F.col("probability").alias("q1"))
    b = models.score(loaded, a, keep=a.columns)
    differs = (F.col("p1") != F.col("prediction")) | (F.col("q1") != F.col("probability"))
    return b.agg(F.count(F.lit(1)).alias("rows_scored"), F.count_if(differs).alias("rows_differing"))


def saved_or_trained(spark: SparkSession, tables_dir: str, name: str, model_path: str | None,
                     out_dir: str | None) -> str:
    """The artifact to score with: ``model_path``, else one already saved in ``out_dir``, else one trained now.

    ``model_path`` may also be a folder of ``retrain_and_promote``; its model in service is used.
    """
    if model_path:
        return model_in_service(spark, model_path) or model_path
    if out_dir and path_exists(spark, f"{out_dir}/metadata"):
        return out_dir
    return train_model(spark, tables_dir, name, out_dir)[1]


def model_in_service(spark: SparkSession, folder: str) -> str | None:
    """The artifact last promoted in ``folder``, or None."""
    if not path_exists(spark, f"{folder}/service"):
        return None
    return spark.read.parquet(f"{folder}/service").agg(F.max_by("path", "since")).first()[0]


def retrain_and_promote(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain the binary forest with newly labelled messages and put the better model into service.

    Four fifths of the timed messages join the training part of the labelled log; copies of a
    message always share a part. Both models are compared on the other fifth, and the one with the
    higher F1 is promoted, the current one on a tie. The current model is the one in service in
    ``out_dir``, at first a forest fitted on the labelled log. Scorers given ``out_dir`` as their
    model path load the promoted one.
    """
    base = out_folder(spark, out_dir, "binary-service")
    new_path = lambda: f"{base}/model-{uuid.uuid4().hex[:12]}"
    paths = {"current": model_in_service(spark, base) or train_model(spark, tables_dir, "rf_binary", new_path())[1],
             "retrained": new_path()}
    message = [F.col("topic"), F.col("key"), F.col("value")]
    drawn = table(spark, tables_dir, "labelled_messages").withColumn(
        "for_test", uniform_real(SPLIT_SEED, message, "messages") >= 0.8)
    rows = materialize(wire.wire_to_model_log(drawn, keep=["for_test", "anomalous", "category"]))

    log, _ = _split(table(spark, tables_dir, "labelled_requests"))
    new = features.number_copies(rows.filter(~F.col("for_test")).select(LABELLED_COLUMNS))
    train = materialize(log.unionByName(new))
    fit = models.fit_feature_stages(train, "anomalous")
    featurized = models.training_rows(fit, train)
    models.save_artifact(models.fit_classifier("rf_binary", fit, featurized), paths["retrained"])
    featurized.unpersist()

    test = rows.filter("for_test").withColumn("label", F.col("anomalous"))
    results = []
    for name, path in paths.items():
        scores = models.score(models.load_artifact(path), test, keep=["label"])
        counts = evaluation.confusion_counts(scores, [])
        results.append(evaluation.metrics_from_counts(counts, []).select(F.lit(name).alias("model"), "*").first())
    best = "retrained" if results[1].f1 > results[0].f1 else "current"
    spark.createDataFrame([(best, paths[best])], "model string, path string").withColumn(
        "since", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{base}/service")
    return spark.createDataFrame(
        [(r.model, r.tp, r.tn, r.fp, r.fn, r.precision, r.recall, r.f1, r.model == best) for r in results],
        "model string, tp long, tn long, fp long, fn long, precision double, recall double, f1 double, promoted boolean")


def train_burst_aware_forest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the binary forest with two features of recent traffic, and the plain one, on the same rows.

    The counts of the last minute are taken over the whole log before it is split. Saves the ten-feature
    model in ``forest``, writes how much of each category of the test part either forest flags to
    ``flagged_shares``, and returns every row with its counts, part and both predictions.
    """
    base = out_folder(spark, out_dir, "burst-forest")
    labelled = table(spark, tables_dir, "labelled_requests")
    tagged = features.split_train_test(labelled, seed=SPLIT_SEED, copy_col="copy")
    rows = materialize(tagged.join(bursts.recent_traffic(labelled), "time", "left"))
    train = rows.filter("part = 'train'").drop("part")
    for name, more in (("forest", BURST_INPUTS), ("plain-forest", [])):
        fit = models.fit_feature_stages(train, more_inputs=more)
        featurized = models.training_rows(fit, train)
        models.save_artifact(models.fit_classifier("rf_binary", fit, featurized), f"{base}/{name}")
        featurized.unpersist()
    kept = [*LABELLED_COLUMNS, *BURST_INPUTS, "part"]
    plain = models.score(models.load_artifact(f"{base}/plain-forest"), rows, keep=kept).select(
        *kept, F.col("prediction").alias("plain_prediction"))
    both = materialize(models.score(models.load_artifact(f"{base}/forest"), plain, keep=plain.columns).select(
        *kept, "prediction", "plain_prediction"))
    both.filter("part = 'test'").groupBy("category").agg(
        F.count("*").alias("requests"), F.avg("prediction").alias("flagged_share"),
        F.avg("plain_prediction").alias("plain_flagged_share")).write.mode("errorifexists").parquet(f"{base}/flagged_shares")
    return both


def score_batch(spark: SparkSession, tables_dir: str, name: str = "rf_binary",
                out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Load a saved artifact and score every labelled row with prediction, probability and class.

    Without ``model_path``, the ``name`` model is trained and saved first.
    """
    artifact = models.load_artifact(saved_or_trained(spark, tables_dir, name, model_path, out_dir))
    return models.score(artifact, table(spark, tables_dir, "labelled_requests"), keep=LABELLED_COLUMNS)


def score_log_batch(spark: SparkSession, tables_dir: str, name: str = "rf_binary",
                    out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Parse a raw log, score every request with a saved binary model, write the flagged ones.

    Without ``model_path``, the ``name`` model is trained and saved first.
    """
    base = out_folder(spark, out_dir, "score-log")
    artifact = models.load_artifact(saved_or_trained(spark, tables_dir, name, model_path, f"{base}/model"))
    requests = parsing.parsed_requests(table(spark, tables_dir, "log_lines"))
    requests = requests.withColumn("size", F.coalesce(F.col("size"), F.lit(0).cast("bigint")))
    requests = requests.withColumn("unix_time", F.unix_seconds("time"))
    keep = ["line_id", "ip", "time", "method", "path", "status", "size", "referrer", "user_agent", "unix_time"]
    flagged = models.score(artifact, requests, keep=keep).filter(F.col("prediction") == 1.0)
    flagged.select(*keep, "prediction").write.mode("errorifexists").parquet(f"{base}/flagged")
    return spark.read.parquet(f"{base}/flagged")
