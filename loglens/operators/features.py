"""Model features: frequency indexes of categorical fields, label indexes,
the eight-value feature vector, and a repeatable train/test split.

Two kinds of index:

* full vocabularies (every distinct value) are kept as tables and applied with
  joins, so they scale with the data and are never collected;
* capped vocabularies (at most 1023 values per field, what 1024-bin trees can
  split on) are small by construction and feed Spark ML's ``StringIndexerModel``.

Values rank by descending row count, ties by ascending value (UTF-8 byte order,
Spark's string order). Null and unseen values map to the field's vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.draws import uniform_real
from loglens.operators.ordering import with_positions
from loglens.operators.sampling import long_values
from loglens.schemas import LABELLED_COLUMNS
from loglens.session import materialize

CATEGORICAL_FIELDS = ["ip", "method", "path", "referrer", "user_agent"]
FEATURE_ORDER = ["status", "size", "unix_time"] + [f"{f}_idx" for f in CATEGORICAL_FIELDS]
MAX_VOCABULARY = 1023


def field_counts(log: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Rows per distinct non-null ``field, value`` (duplicates counted)."""
    return (long_values(log, fields or CATEGORICAL_FIELDS)
            .groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows")))


def index_categoricals(log: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Full frequency index per field: ``field, value, rows, index``.

    Ranked with a two-level global numbering, so a field with billions of
    distinct values is not ranked in one task.
    """
    counts = field_counts(log, fields)
    ranked = with_positions(counts, order=[F.col("rows").desc(), F.col("value")],
                            partition_by=["field"], out_col="index", start=0)
    return ranked.select("field", "value", "rows", F.col("index").cast("double").alias("index"))


def capped_vocabulary_index(log: DataFrame, cap: int = MAX_VOCABULARY,
                            fields: list[str] | None = None, buckets: int = 256) -> DataFrame:
    """The ``cap`` highest-ranked values per field: ``field, value, rows, index``.

    A two-level top-k: values are spread over ``buckets`` hash buckets per
    field and each bucket keeps its own top ``cap``; the field's top ``cap`` is
    then taken from at most ``cap x buckets`` survivors, so no task ranks a
    field's whole vocabulary. Exact, because a value in the field's top ``cap``
    is also in its bucket's top ``cap``.
    """
    order = [F.col("rows").desc(), F.col("value")]
    counts = field_counts(log, fields).withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    local = F.row_number().over(Window.partitionBy("field", "_b").orderBy(*order))
    survivors = counts.withColumn("_r", local).filter(F.col("_r") <= cap).drop("_r", "_b")
    rank = F.row_number().over(Window.partitionBy("field").orderBy(*order))
    return (survivors.withColumn("_r", rank).filter(F.col("_r") <= cap)
            .select("field", "value", "rows", (F.col("_r") - 1).cast("double").alias("index")))


def capped_vocabularies(log: DataFrame, cap: int = MAX_VOCABULARY,
                        fields: list[str] | None = None) -> dict[str, list[str]]:
    """Capped vocabularies as ordered lists (at most ``cap`` per field)."""
    fields = fields or CATEGORICAL_FIELDS
    rows = capped_vocabulary_index(log, cap, fields).select("field", "value", "index").collect()
    out: dict[str, list[str]] = {f: [] for f in fields}
    for r in sorted(rows, key=lambda r: (r["field"], r["index"])):
        out[r["field"]].append(r["value"])
    return out


def index_label(labelled: DataFrame) -> DataFrame:
    """Class index of each label value, for both targets.

    ``anomalous``: the label is the value itself. ``category``: 0 for the most
    frequent, ties by name (ranked with the two-level numbering, whatever the
    number of distinct categories).
    """
    binary = (labelled.groupBy("anomalous").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("anomalous").alias("target"), F.col("anomalous").cast("string").alias("class_name"),
                      "rows", F.col("anomalous").cast("double").alias("label")))
    multi = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    multi = with_positions(multi, order=[F.col("rows").desc(), F.col("category")], out_col="_pos", start=0)
    multi = multi.select(F.lit("category").alias("target"), F.col("category").alias("class_name"),
                         "rows", F.col("_pos").cast("double").alias("label"))
    return binary.unionByName(multi)


def category_classes(labelled: DataFrame) -> list[str]:
    """Category names in label order (most frequent first, ties by name as UTF-8 bytes).

    A classifier's class list lives on the driver with the model, so the per-class
    counts (one row per class) are collected and ordered there.
    """
    counts = labelled.groupBy("category").agg(F.count(F.lit(1)).alias("rows")).collect()
    ordered = sorted(counts, key=lambda r: (-r["rows"], (r["category"] or "").encode("utf-8")))
    return [r["category"] for r in ordered]


def model_inputs(log: DataFrame) -> DataFrame:
    """Numeric inputs: status and size with nulls as 0, and whole epoch seconds."""
    return (log.withColumn("status_value", F.coalesce(F.col("status").cast("double"), F.lit(0.0)))
            .withColumn("size_value", F.coalesce(F.col("size").cast("double"), F.lit(0.0)))
            .withColumn("unix_time", F.unix_seconds(F.col("time"))))


@dataclass
class FeatureStage:
    """A fitted full-vocabulary feature stage (vocabularies kept as tables)."""

    vocabulary: DataFrame          # field, value, rows, index
    labels: DataFrame | None = None  # target, class_name, rows, label
    target: str = "anomalous"

    @classmethod
    def fit(cls, labelled: DataFrame, target: str = "anomalous") -> "FeatureStage":
        if target not in ("anomalous", "category"):
            raise ValueError("target must be 'anomalous' or 'category'")
        labels = index_label(labelled).filter(F.col("target") == target)
        return cls(vocabulary=materialize(index_categoricals(labelled)), labels=labels, target=target)

    def _sizes(self) -> Column:
        """Scalar map field -> vocabulary size (one small aggregate)."""
        sizes = self.vocabulary.groupBy("field").agg(F.count(F.lit(1)).alias("n"))
        return sizes.select(F.map_from_entries(F.collect_list(F.struct("field", "n")))).scalar()

    def features(self, log: DataFrame) -> DataFrame:
        """Add ``features``: the eight doubles in model order.

        The ``MAX_VOCABULARY`` most frequent values of each field are looked up in small broadcast
        tables. Rows that hold rarer ones are stored once with a number, and one join looks up
        the rarer values of all fields together.
        """
        sizes = self._sizes()
        frequent = F.col("index") < MAX_VOCABULARY
        out = model_inputs(log)
        for f in CATEGORICAL_FIELDS:
            top = F.broadcast(self.vocabulary.filter(frequent & (F.col("field") == f)).select(
                F.col("value").alias("_v"), F.col("index").alias(f"_i_{f}")))  # at most MAX_VOCABULARY rows
            out = out.join(top, out[f] == top["_v"], "left").drop("_v")
        asked = [F.when(F.col(f"_i_{f}").isNull() & F.col(f).isNotNull(), F.struct(F.lit(f).alias("field"), F.col(f).alias("value")))
                 for f in CATEGORICAL_FIELDS]
        out = materialize(out.withColumn("_asked", F.array_compact(F.array(*asked)))
                          .withColumn("_row", F.monotonically_increasing_id()))
        none = F.create_map().cast("map<string,double>")
        known = out.filter(F.size("_asked") == 0).withColumn("_rare", none)
        row = F.struct(*[c for c in out.columns if c != "_row"]).alias("_all")
        rare = self.vocabulary.filter(~frequent).select("field", "value", F.col("index").alias("_index"))
        found = (out.select("_row", row, F.inline("_asked")).join(rare, ["field", "value"], "left")
                 .groupBy("_row").agg(F.first("_all").alias("_all"), F.map_from_entries(
                     F.collect_list(F.struct("field", "_index"))).alias("_rare"))  # an entry a field at most
                 .select("_all.*", "_row", "_rare"))
        index = [F.coalesce(F.col(f"_i_{f}"), F.col("_rare")[f], F.coalesce(sizes[F.lit(f)], F.lit(0)).cast("double"))
                 for f in CATEGORICAL_FIELDS]
        vec = F.array(F.col("status_value"), F.col("size_value"), F.col("unix_time").cast("double"), *index)
        return known.unionByName(found).select(*log.columns, vec.alias("features"))

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``label``; a category the index does not know is an error."""
        if self.target == "anomalous":
            return df.withColumn("label", F.col("anomalous").cast("double"))
        lab = self.labels.select(F.col("class_name").alias("_c"), F.col("label").alias("_l"))
        j = df.join(lab, df["category"] == lab["_c"], "left")
        checked = F.when(F.col("_l").isNull(),
                         F.raise_error(F.concat(F.lit("unknown category: "), F.coalesce(F.col("category"), F.lit("NULL"))))
                         ).otherwise(F.col("_l"))
        return j.withColumn("label", checked.cast("double")).drop("_c", "_l")

    def save(self, path: str, overwrite: bool = False) -> None:
        mode = "overwrite" if overwrite else "errorifexists"
        self.vocabulary.write.mode(mode).parquet(f"{path}/vocabulary")
        if self.labels is not None:
            self.labels.write.mode(mode).parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureStage":
        labels = spark.read.parquet(f"{path}/labels")
        target = labels.select("target").first()
        return cls(vocabulary=spark.read.parquet(f"{path}/vocabulary"), labels=labels,
                   target=target[0] if target else "anomalous")


def assemble_features(labelled: DataFrame) -> DataFrame:
    """Labelled rows plus the feature vector, indexes fitted on the same rows."""
    return FeatureStage.fit(labelled).features(labelled).select(*LABELLED_COLUMNS, "features")


def fit_features(labelled: DataFrame, target: str = "anomalous") -> tuple[DataFrame, FeatureStage]:
    """Fit the full feature stage and apply it: labelled columns, features, label."""
    stage = FeatureStage.fit(labelled, target)
    return stage.label(stage.features(labelled)).select(*LABELLED_COLUMNS, "features", "label"), stage


#: Copies of one row that a task deals out at a time.
COPY_BLOCK = 100_000


def number_copies(df: DataFrame, out: str = "copy") -> DataFrame:
    """Number equal rows from 0, whatever their order: no two rows of the result are equal.

    Rows are counted where they lie before one shuffle brings equal ones together. Of a row with more
    than ``COPY_BLOCK`` copies, the copies are then dealt out in blocks, so it fills no single task.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    n = F.col("_copies")
    few = counted.filter(n <= COPY_BLOCK).select(*df.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias(out))
    blocks = counted.filter(n > COPY_BLOCK).withColumn(
        "_first", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, F.lit(COPY_BLOCK).cast("bigint")))).repartition("_first", *df.columns)
    many = blocks.select(*df.columns, F.explode(F.sequence(F.col("_first"), F.least(F.col("_first") + COPY_BLOCK, n) - 1)).alias(out))
    return few.union(many)


def split_train_test(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42,
                     part_col: str = "part", copy_col: str | None = None) -> DataFrame:
    """Tag every row 'train' or 'test' by a keyed draw over its content and copy number.

    The same seed and rows give the same parts under any partitioning or row order, and a request
    that makes up much of the log is split like any other. ``copy_col`` keeps the copy number.
    """
    share = weights[0] / (weights[0] + weights[1])
    rows = number_copies(df, "_copy")
    u = uniform_real(seed, [F.col(c) for c in [*df.columns, "_copy"]], "split")
    kept = [F.col("_copy").alias(copy_col)] if copy_col else []
    return rows.select(*df.columns, *kept, F.when(u < share, F.lit("train")).otherwise(F.lit("test")).alias(part_col))
