"""Jobs that fit and apply feature stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import evaluation, features, parsing, wire
from loglens.plans._io import out_folder, table


def index_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full frequency index of the five categorical fields of the labelled log."""
    return features.index_categoricals(table(spark, tables_dir, "labelled_requests"))


def capped_vocabulary_index(spark: SparkSession, tables_dir: str, cap: int = features.MAX_VOCABULARY) -> DataFrame:
    """Frequency index capped at ``cap`` values per field, over the raw log's usable requests."""
    return features.capped_vocabulary_index(parsing.parsed_requests(table(spark, tables_dir, "log_lines")), cap)


def index_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index of each label value for the binary and seven-class targets."""
    return features.index_label(table(spark, tables_dir, "labelled_requests"))


def unmapped_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of the labelled log that a fitted seven-class model cannot name."""
    return evaluation.unmapped_labels(table(spark, tables_dir, "labelled_requests"),
                                      table(spark, tables_dir, "model_classes"))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-value feature vector of every labelled request."""
    return features.assemble_features(table(spark, tables_dir, "labelled_requests"))


def fit_features(spark: SparkSession, tables_dir: str, target: str = "anomalous",
                 out_dir: str | None = None) -> DataFrame:
    """Fit the full feature stage, save it (vocabularies and class names), apply it."""
    labelled = table(spark, tables_dir, "labelled_requests")
    rows, stage = features.fit_features(labelled, target)
    stage.save(out_folder(spark, out_dir, "feature-stage"))
    return rows


def inference_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of wire requests from a stage fitted on the labelled log."""
    stage = features.FeatureStage.fit(table(spark, tables_dir, "labelled_requests"))
    log = wire.wire_to_model_log(table(spark, tables_dir, "wire_messages"))
    return stage.features(log).select(*wire.POSITION, "features")


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every labelled row tagged 'train' (80%) or 'test' (20%), repeatably."""
    return features.split_train_test(table(spark, tables_dir, "labelled_requests"), seed=seed)
