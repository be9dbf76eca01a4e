"""Corpus pipeline: from raw documents to token ids in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything that the one before it
kept. All but the last return the columns of ``docs``. Null and empty texts pass through every
stage but the first, which drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.decontaminate import find_contamination
from loglens.llm.language import UNKNOWN, fit_profiles, identify_languages
from loglens.llm.line_dedup import LineIndex, drop_repeated_lines
from loglens.llm.near_dedup import near_duplicates
from loglens.llm.tokenize import encode_texts, load_model
from loglens.session import scratch_path
from loglens.sources.tables import table_path


#: Rows that Python workers get at a time: texts are long, and Spark's default of 10,000 fills a worker's memory.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"


def _in_short_batches(spark: SparkSession) -> None:
    """Set ``BATCH_ROWS`` for the session, unless it has a value of its own."""
    name, default, rows = BATCH_ROWS
    if spark.conf.get(name, default) == default:
        spark.conf.set(name, rows)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: those that have no letters."""
    _in_short_batches(spark)
    found = identify_languages(docs, fit_profiles(docs))
    return found.filter(~F.col("lang_pred").eqNullSafe(UNKNOWN)).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each repeated line in one document only, drop documents that this leaves without text, and
    bring ``n_chars`` up to date."""
    _in_short_batches(spark)
    kept = drop_repeated_lines(docs, LineIndex.empty(spark).insert(docs)).filter(
        "n_dropped = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    _in_short_batches(spark)
    others = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = find_contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.filter(~F.col("contaminated")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document that is left."""
    _in_short_batches(spark)
    return encode_texts(docs, load_model())


STAGES = [
    ("language", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written once and read by the next stage."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
