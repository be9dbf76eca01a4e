"""The labelled log as CSV with a header, lossless in both directions.

Quotes are escaped by doubling, as spreadsheet tools write them; nulls are
written as ``\\N`` so that empty strings stay empty strings; leading and trailing
spaces are kept; times carry milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.schemas import LABELLED

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def _text_columns(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    return df.select(*[F.regexp_replace(c, pattern, replacement).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])


def write_labelled_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as a CSV folder with a header line."""
    # A text like the null mark itself gets one more backslash, which reading takes off again.
    marked = _text_columns(df, r"^(\\+N)\z", r"\\$1")
    marked.write.mode(mode).options(**CSV_OPTIONS, quoteAll="true").csv(path)


def read_labelled_csv(spark: SparkSession, path: str, schema: T.StructType = LABELLED,
                      infer: bool = False) -> DataFrame:
    """Read a CSV folder back with a declared schema (no inference pass).

    ``infer=True`` instead infers column types with an extra pass over the
    files, for CSVs of unknown layout.
    """
    if infer:
        found = spark.read.options(**CSV_OPTIONS, inferSchema="true").csv(path)
    else:
        found = spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(path)
    return _text_columns(found, r"^\\(\\+N)\z", "$1")
