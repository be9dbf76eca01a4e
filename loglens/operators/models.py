"""Classifiers over the eight request features, saved as one artifact each.

An artifact is a Spark ML ``PipelineModel``: the capped field indexers, the
feature assembler, the fitted classifier, and an ``IndexToString`` stage that
names the predicted class. One directory therefore holds features, classifier
and class names, loads with ``PipelineModel.load`` and scores batches and
streams alike (every stage is a row-wise projection).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.features import (CATEGORICAL_FIELDS, MAX_VOCABULARY, capped_vocabularies,
                                        category_classes, model_inputs, number_copies)
from loglens.schemas import LABELLED_COLUMNS

NUMERIC_INPUTS = ["status_value", "size_value", "unix_time"]
INDEX_COLUMNS = [f"{f}_idx" for f in CATEGORICAL_FIELDS]
BINARY_CLASSES = ["0", "1"]
SEED = 42
ROWS_PER_PARTITION = 1_000_000


def random_forest(seed: int = SEED) -> RandomForestClassifier:
    """20 trees of depth at most 5, gini, bootstrap, square-root feature subsets, 1024 bins."""
    return RandomForestClassifier(numTrees=20, maxDepth=5, impurity="gini", bootstrap=True,
                                  featureSubsetStrategy="sqrt", maxBins=1024, seed=seed)


def logistic_regression(family: str = "auto") -> LogisticRegression:
    """L2 penalty 0.01, at most 100 iterations, standardized, with intercept."""
    return LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0,
                              standardization=True, fitIntercept=True, family=family)


def boosted_trees(seed: int = SEED) -> GBTClassifier:
    """20 rounds of depth-5 trees, 1024 bins, step 0.1, logistic loss (binary only)."""
    return GBTClassifier(maxIter=20, maxDepth=5, maxBins=1024, stepSize=0.1,
                         lossType="logistic", seed=seed)


def perceptron(classes: int, seed: int = SEED) -> MultilayerPerceptronClassifier:
    """Layers 8, 10, classes; sigmoid hidden units, softmax output, L-BFGS."""
    return MultilayerPerceptronClassifier(layers=[8, 10, classes], blockSize=128, seed=seed, maxIter=100)


def trainer(name: str, classes: int):
    kind = name.split("_")[0]
    if kind == "rf":
        return random_forest()
    if kind == "lr":
        return logistic_regression("binomial" if name.endswith("_binary") else "multinomial")
    if kind == "gbt":
        if classes != 2:
            raise ValueError("boosted trees support two classes only")
        return boosted_trees()
    if kind == "mlp":
        return perceptron(classes)
    raise ValueError(f"unknown model {name!r}")


@dataclass
class FeatureFit:
    """Feature stages fitted on a training part, and the class names."""

    indexer: StringIndexerModel
    assembler: VectorAssembler
    classes: list[str]
    target: str

    def transform(self, log: DataFrame) -> DataFrame:
        return self.assembler.transform(self.indexer.transform(model_inputs(log)))

    def with_label(self, df: DataFrame) -> DataFrame:
        if self.target == "anomalous":
            return df.withColumn("label", F.col("anomalous").cast("double"))
        lab = StringIndexerModel.from_labels(self.classes, inputCol="category", outputCol="label",
                                             handleInvalid="error")
        return lab.transform(df)


def fit_feature_stages(train: DataFrame, target: str = "anomalous", cap: int = MAX_VOCABULARY,
                       more_inputs: list[str] | None = None) -> FeatureFit:
    """Fit capped indexers (at most ``cap`` values per field) and class names on ``train``.

    ``more_inputs`` names numeric columns that join the eight features; rows to score need them too.
    """
    vocab = capped_vocabularies(train, cap)
    indexer = StringIndexerModel.from_arrays_of_labels(
        [vocab[f] for f in CATEGORICAL_FIELDS], inputCols=CATEGORICAL_FIELDS,
        outputCols=INDEX_COLUMNS, handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_INPUTS + INDEX_COLUMNS + (more_inputs or []), outputCol="features")
    classes = BINARY_CLASSES if target == "anomalous" else category_classes(train)
    return FeatureFit(indexer, assembler, classes, target)


def training_rows(fit: FeatureFit, train: DataFrame) -> DataFrame:
    """Featurized, cached training rows in a layout that only their content decides.

    Some trainers draw random samples partition by partition. Rows are therefore placed in one
    partition for each ``ROWS_PER_PARTITION`` of them, eight at least, by a hash of their content and
    copy number and sorted there: the same rows and seed give the same model on any cluster, and
    a row with many copies spreads over all partitions. Rows without a ``copy`` number get one
    first. Call ``unpersist`` once all models are fitted.
    """
    if "copy" not in train.columns:
        train = number_copies(train)
    parts = 8 + train.count() // ROWS_PER_PARTITION
    placed = train.repartition(parts, *train.columns).sortWithinPartitions(*train.columns)
    return fit.with_label(fit.transform(placed)).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)


def fit_classifier(name: str, fit: FeatureFit, rows: DataFrame) -> PipelineModel:
    """Fit one classifier on ``training_rows`` and wrap it as an artifact."""
    model = trainer(name, len(fit.classes)).fit(rows)
    namer = IndexToString(inputCol="prediction", outputCol="class", labels=fit.classes)
    return PipelineModel(stages=[fit.indexer, fit.assembler, model, namer])


def class_names_of(artifact: PipelineModel) -> list[str]:
    return list(artifact.stages[-1].getLabels())


def score(artifact: PipelineModel, log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Score rows: ``keep`` columns plus prediction, probability (array) and class."""
    keep = keep if keep is not None else list(log.columns)
    out = artifact.transform(model_inputs(log))
    return out.select(*keep, "prediction", vector_to_array("probability").alias("probability"), "class")


def save_artifact(artifact: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save features, classifier and class names together; refuse to overwrite unless asked."""
    writer = artifact.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_artifact(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def test_predictions(artifact: PipelineModel, fit: FeatureFit, test: DataFrame) -> DataFrame:
    """Held-out rows: labelled columns, label, prediction and probability."""
    labelled = fit.with_label(test.select(*LABELLED_COLUMNS))
    scored = score(artifact, labelled, keep=LABELLED_COLUMNS + ["label"])
    return scored.select(*LABELLED_COLUMNS, "label", "prediction", "probability")
