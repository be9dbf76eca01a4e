"""Jobs over stored model scores and class names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import evaluation
from loglens.plans._io import out_folder, table


def _scores(spark, tables_dir):
    return table(spark, tables_dir, "model_scores")


def _classes(spark, tables_dir):
    return table(spark, tables_dir, "model_classes")


def label_prediction_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and predicted class of every stored score as integers."""
    return evaluation.label_prediction_pairs(_scores(spark, tables_dir))


def filter_anomalies_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests a binary model flagged as anomalous."""
    return evaluation.filter_anomalies_binary(_scores(spark, tables_dir))


def filter_anomalies_multiclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests a seven-class model assigned to an anomaly class, judged by name."""
    return evaluation.filter_anomalies_multiclass(_scores(spark, tables_dir), _classes(spark, tables_dir))


def name_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class names of the true and predicted class of every stored score."""
    return evaluation.name_predictions(_scores(spark, tables_dir), _classes(spark, tables_dir))


def prediction_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each model predicted for each class name."""
    return evaluation.prediction_distribution(_scores(spark, tables_dir), _classes(spark, tables_dir))


def anomaly_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dashboard's anomaly table (time and type) and return it."""
    report = evaluation.anomaly_report(_scores(spark, tables_dir), _classes(spark, tables_dir))
    path = out_folder(spark, out_dir, "anomaly-report")
    report.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, tn, fp and fn of each binary model."""
    s = _scores(spark, tables_dir).filter(evaluation.is_binary())
    return evaluation.confusion_counts(s).drop("rows")


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each binary model."""
    return evaluation.binary_metrics(_scores(spark, tables_dir))


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of each binary model."""
    return evaluation.area_under_roc(_scores(spark, tables_dir))


def area_under_roc_binned(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    """ROC area of each binary model from at most ``bins`` score groups."""
    return evaluation.area_under_roc_binned(_scores(spark, tables_dir), bins)


def multiclass_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 of each seven-class model."""
    return evaluation.multiclass_metrics(_scores(spark, tables_dir))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every model's headline metrics, one row per run and model."""
    return evaluation.compare_models(_scores(spark, tables_dir))


def compare_models_by_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison as one row per run and metric, one column per model."""
    return evaluation.compare_models_by_metric(_scores(spark, tables_dir))
