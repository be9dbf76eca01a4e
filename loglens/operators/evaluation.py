"""Model evaluation over stored scores: confusion counts, metrics, ROC areas,
class names and side-by-side comparisons.

Scores are keyed by ``run_id`` and ``model``; a model name ending in
``_binary`` or ``_multiclass`` says which task it solves. Every metric is one
aggregation (no repeated passes per metric), and class names come from the
fitted class table, never from fixed indexes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.ordering import with_positions, with_running_totals
from loglens.schemas import NORMAL_CATEGORY
from loglens.session import materialize

MODEL_KEYS = ["run_id", "model"]
BINARY_MODELS = ["rf_binary", "lr_binary", "gbt_binary", "mlp_binary"]
MULTICLASS_MODELS = ["rf_multiclass", "lr_multiclass", "mlp_multiclass"]
METRICS = ["accuracy", "precision", "recall", "f1", "auc"]


def is_binary(model: Column | None = None) -> Column:
    return (model if model is not None else F.col("model")).endswith("_binary")


def is_multiclass(model: Column | None = None) -> Column:
    return (model if model is not None else F.col("model")).endswith("_multiclass")


def positive_score(probability: str = "probability") -> Column:
    """The positive-class probability: the second entry of the probability array."""
    return F.element_at(F.col(probability), 2)


def _ratio(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def label_prediction_pairs(scores: DataFrame) -> DataFrame:
    return scores.select("score_id", "run_id", "model",
                         F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"))


def confusion_counts(scores: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """tp, tn, fp, fn per model (positive class 1) in one aggregation."""
    keys = MODEL_KEYS if keys is None else keys
    lab, pred = F.col("label"), F.col("prediction")
    return scores.groupBy(*keys).agg(
        F.count_if((lab == 1) & (pred == 1)).alias("tp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"),
        F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 1) & (pred == 0)).alias("fn"),
        F.count(F.lit(1)).alias("rows"))


def metrics_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy, precision, recall and F1; each 0 when its denominator is 0."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    p = _ratio(tp, tp + fp)
    r = _ratio(tp, tp + fn)
    return counts.select(
        *keys, "tp", "tn", "fp", "fn",
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        p.alias("precision"), r.alias("recall"),
        _ratio(F.lit(2.0) * p * r, p + r).alias("f1"))


def binary_metrics(scores: DataFrame) -> DataFrame:
    counts = confusion_counts(scores.filter(is_binary()))
    return metrics_from_counts(counts, MODEL_KEYS).select(
        *MODEL_KEYS, "accuracy", "precision", "recall", "f1")


def score_counts(scores: DataFrame, keys: list[str] | None = None, score: Column | None = None) -> DataFrame:
    """Positive and negative rows per distinct score (a map-side combined aggregate)."""
    keys = MODEL_KEYS if keys is None else keys
    s = positive_score() if score is None else score
    return (scores.select(*keys, s.alias("score"), F.col("label"))
            .groupBy(*keys, "score")
            .agg(F.count_if(F.col("label") == 1).alias("pos"),
                 F.count_if(F.col("label") == 0).alias("neg")))


def _auc_from_steps(steps: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of pos x (negatives strictly below + half the tied negatives), normalised."""
    per = steps.groupBy(*keys).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_u"))
    defined = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(defined, F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
    return per.select(*keys, F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"), auc.alias("auc"))


def area_under_roc_exact(score_table: DataFrame, keys: list[str]) -> DataFrame:
    """Exact ROC area from ``keys..., score, pos, neg`` (ties count one half).

    Negatives below each score come from a two-level running total, so a model
    with billions of distinct scores is not ranked in a single task.
    """
    steps = with_running_totals(score_table, order=["score"], sums={"neg_below": "neg"},
                                partition_by=keys, inclusive=False)
    return _auc_from_steps(steps, keys)


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Exact ROC area of each binary model's positive-class score."""
    return area_under_roc_exact(score_counts(scores.filter(is_binary())), MODEL_KEYS)


def area_under_roc_binned(scores: DataFrame, bins: int = 1000) -> DataFrame:
    """ROC area from a curve of at most ``bins`` groups of consecutive scores.

    Exact when a model has at most ``bins`` distinct scores. Otherwise a group ends
    whenever the curve has moved on by about ``2 / bins`` of all positives and
    negatives together, so heavy scores get groups of their own.
    """
    keys = MODEL_KEYS
    sc = score_counts(scores.filter(is_binary()))
    curve = with_running_totals(sc.withColumn("_one", F.lit(1)), order=["score"], partition_by=keys, inclusive=False,
                                sums={"pos_before": "pos", "neg_before": "neg", "rank": "_one"})
    totals = sc.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d"), F.greatest(F.sum("pos"), F.lit(1)).alias("_p"),
                                   F.greatest(F.sum("neg"), F.lit(1)).alias("_n"))
    moved = F.floor(F.lit(bins / 2) * (F.col("pos_before") / F.col("_p") + F.col("neg_before") / F.col("_n")))
    binned = (curve.join(totals, keys)
              .withColumn("bin", F.when(F.col("_d") <= bins, F.col("rank")).otherwise(moved))
              .groupBy(*keys, "bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))
    # At most `bins` rows per model: a bounded window.
    below = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    steps = binned.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    return _auc_from_steps(steps, keys).select(*keys, "auc")


def multiclass_metrics_from_pairs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 from
    ``keys..., label, prediction, n`` counts.

    Each pair count is credited to its true class (labelled, correct) and to its
    predicted class (predicted) in one aggregation, so no join is needed. A class
    never predicted has precision 0; F1 is 0 when precision and recall are both
    0; predicted classes absent from the labels add nothing.
    """
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    zero = F.lit(0).cast("bigint")
    credits = F.array(
        F.struct(F.col("label").alias("cls"), F.col("n").cast("bigint").alias("labelled"),
                 hit.cast("bigint").alias("correct"), zero.alias("predicted")),
        F.struct(F.col("prediction").alias("cls"), zero.alias("labelled"), zero.alias("correct"),
                 F.col("n").cast("bigint").alias("predicted")))
    per_class = (pairs.select(*keys, F.inline(credits))
                 .groupBy(*keys, "cls").agg(F.sum("labelled").alias("labelled"),
                                            F.sum("correct").alias("correct"),
                                            F.sum("predicted").alias("predicted"))
                 .filter(F.col("labelled") > 0))
    p = _ratio(F.col("correct"), F.col("predicted"))
    r = _ratio(F.col("correct"), F.col("labelled"))
    per_class = per_class.select(*keys, "labelled", "correct", p.alias("p"), r.alias("r"),
                                 _ratio(F.lit(2.0) * p * r, p + r).alias("f"))
    agg = per_class.groupBy(*keys).agg(
        F.sum("labelled").alias("rows"), F.sum("correct").alias("_c"),
        F.sum(F.col("labelled") * F.col("p")).alias("_wp"),
        F.sum(F.col("labelled") * F.col("r")).alias("_wr"),
        F.sum(F.col("labelled") * F.col("f")).alias("_wf"))
    rows = F.col("rows")
    return agg.select(*keys, rows.cast("bigint").alias("rows"),
                      _ratio(F.col("_c"), rows).alias("accuracy"),
                      _ratio(F.col("_wp"), rows).alias("weighted_precision"),
                      _ratio(F.col("_wr"), rows).alias("weighted_recall"),
                      _ratio(F.col("_wf"), rows).alias("weighted_f1"))


def multiclass_metrics(scores: DataFrame) -> DataFrame:
    pairs = (scores.filter(is_multiclass())
             .groupBy(*MODEL_KEYS, "label", "prediction").agg(F.count(F.lit(1)).alias("n")))
    return multiclass_metrics_from_pairs(pairs, MODEL_KEYS)


def class_names(model_classes: DataFrame) -> DataFrame:
    """One name per (run_id, model, class_index); repeated copies removed."""
    return model_classes.select("run_id", "model", "class_index", "class_name") \
        .dropDuplicates(["run_id", "model", "class_index"])


def _named(scores: DataFrame, classes: DataFrame, index_col: str, out_col: str) -> DataFrame:
    c = classes.select(F.col("run_id").alias("_r"), F.col("model").alias("_m"),
                       F.col("class_index").alias("_i"), F.col("class_name").alias(out_col))
    cond = ((scores["run_id"] == c["_r"]) & (scores["model"] == c["_m"])
            & (scores[index_col] == c["_i"].cast("double")))
    return scores.join(c, cond, "left").drop("_r", "_m", "_i")


def name_predictions(scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Class names of the true and predicted indexes (null when unnamed)."""
    classes = class_names(model_classes)
    s = scores.select("score_id", "run_id", "model", "label", "prediction")
    s = _named(s, classes, "label", "true_class")
    s = _named(s, classes, "prediction", "predicted_class")
    return s.select("score_id", "run_id", "model", "true_class", "predicted_class")


def prediction_distribution(scores: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Rows per model and predicted class name, by class name within a model."""
    named = name_predictions(scores, model_classes)
    return (named.groupBy("run_id", "model", F.col("predicted_class").alias("class"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("run_id", "model", F.col("class").asc_nulls_first()))


def filter_anomalies_binary(scores: DataFrame) -> DataFrame:
    """Rows a binary model flagged (prediction 1), with the positive score."""
    return (scores.filter(is_binary() & (F.col("prediction") == 1.0))
            .select("score_id", "run_id", "model", "time", "label", positive_score().alias("score")))


def filter_anomalies_multiclass(scores: DataFrame, model_classes: DataFrame,
                                keep_unnamed: bool = False) -> DataFrame:
    """Rows a seven-class model assigned to an anomaly class, judged by name.

    With ``keep_unnamed`` a prediction that has no class name is kept with a
    null class instead of being dropped.
    """
    classes = class_names(model_classes)
    s = scores.filter(is_multiclass()).select("score_id", "run_id", "model", "time", "prediction")
    named = _named(s, classes, "prediction", "class")
    keep = F.col("class") != NORMAL_CATEGORY
    keep = (keep | F.col("class").isNull()) if keep_unnamed else (F.col("class").isNotNull() & keep)
    return named.filter(keep).select("score_id", "run_id", "model", "time", "prediction", "class")


def anomaly_report(scores: DataFrame, model_classes: DataFrame, keep_unnamed: bool = False) -> DataFrame:
    """The dashboard table: one row per detected anomaly with its time and type."""
    return (filter_anomalies_multiclass(scores, model_classes, keep_unnamed)
            .select("score_id", "run_id", "model", "time", F.col("class").alias("type")))


def score_summary(scores: DataFrame) -> DataFrame:
    """Rows per run, model, label, prediction and positive score (binary models only).

    One scan and one map-side combined aggregate of the scores, materialized so
    the confusion counts, ROC areas and multiclass metrics all read it instead
    of rescanning the scores.
    """
    binary = is_binary()
    summary = (scores.filter(binary | is_multiclass())
               .groupBy("run_id", "model", "label", "prediction",
                        F.when(binary, positive_score()).alias("score"))
               .agg(F.count(F.lit(1)).alias("n")))
    return materialize(summary)


def compare_models(scores: DataFrame) -> DataFrame:
    """Headline metrics of every model side by side, one row per run and model."""
    summary = score_summary(scores)
    binary = summary.filter(is_binary())
    lab, pred, n = F.col("label"), F.col("prediction"), F.col("n")

    def count_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    counts = binary.groupBy(*MODEL_KEYS).agg(
        count_where((lab == 1) & (pred == 1)).alias("tp"), count_where((lab == 0) & (pred == 0)).alias("tn"),
        count_where((lab == 0) & (pred == 1)).alias("fp"), count_where((lab == 1) & (pred == 0)).alias("fn"),
        F.sum(n).cast("bigint").alias("rows"))
    bm = metrics_from_counts(counts, MODEL_KEYS).join(counts.select(*MODEL_KEYS, "rows"), MODEL_KEYS)
    steps = binary.groupBy(*MODEL_KEYS, "score").agg(count_where(lab == 1).alias("pos"),
                                                     count_where(lab == 0).alias("neg"))
    auc = area_under_roc_exact(steps, MODEL_KEYS).select(*MODEL_KEYS, "auc")
    b = bm.join(auc, MODEL_KEYS, "left").select(
        *MODEL_KEYS, F.lit("binary").alias("task"), "rows", "accuracy", "precision", "recall", "f1", "auc")
    pairs = (summary.filter(is_multiclass())
             .groupBy(*MODEL_KEYS, "label", "prediction").agg(F.sum("n").alias("n")))
    mm = multiclass_metrics_from_pairs(pairs, MODEL_KEYS).select(
        *MODEL_KEYS, F.lit("multiclass").alias("task"), "rows", "accuracy",
        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
        F.col("weighted_f1").alias("f1"), F.lit(None).cast("double").alias("auc"))
    return b.unionByName(mm)


def compare_models_by_metric(scores: DataFrame, models: list[str] | None = None) -> DataFrame:
    """The comparison transposed: one row per run and metric, one column per model."""
    models = models or (BINARY_MODELS + MULTICLASS_MODELS)
    long = (compare_models(scores).filter(F.col("model").isin(models))
            .unpivot(MODEL_KEYS, METRICS, "metric", "value"))
    wide = long.groupBy("run_id", "metric").pivot("model", models).agg(F.first("value"))
    runs = (scores.select("run_id").distinct()
            .select("run_id", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric")))
    out = runs.join(wide, ["run_id", "metric"], "left")
    return out.select("run_id", "metric", *[F.col(m).cast("double").alias(m) for m in models])


def unmapped_labels(labelled: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Categories of the labelled log that a seven-class model cannot name.

    The category list is one aggregated array (a scalar subquery), compared with
    each model's collected class names; no cross join.
    """
    categories = labelled.select(F.array_sort(F.collect_set("category"))).scalar()
    known = (class_names(model_classes).filter(is_multiclass())
             .groupBy("run_id", "model").agg(F.collect_set("class_name").alias("_names")))
    return known.select("run_id", "model",
                        F.explode(F.array_except(categories, F.col("_names"))).alias("category"))
