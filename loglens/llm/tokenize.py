"""SentencePiece encoding and decoding of document tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.pieces import PieceTransducer, compile_model
from loglens.sources.tables import table_path

MODEL = "piece_bpe_32k.model"
#: Texts are encoded and handed on in pieces of about so many ids.
BATCH_IDS = 2_000_000


def load_model(path: str | None = None) -> PieceTransducer:
    """Compile a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return compile_model(f.read())


def encode_texts(docs: DataFrame, model: PieceTransducer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, pieces, n_pieces, round_trip) of every row: its piece ids, and whether they decode to the text.

    The model's few hundred kilobytes travel with the task. A null or empty text has no pieces
    and decodes to the empty text. A text with the mark ``▁`` itself decodes to a space there.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, parts, same = 0, [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                ids = model.encode(text)
                same.append(model.decode(ids) == text)
                parts.append(np.array(ids, np.int32))
                if i + 1 == len(batch) or sum(map(len, parts[-64:])) > BATCH_IDS or len(parts) == 512:
                    sizes = np.array([len(p) for p in parts])
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(at, len(parts)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(np.concatenate(parts))),
                        pa.array(sizes, pa.int64()), pa.array(same)], ["id", "pieces", "n_pieces", "round_trip"])
                    at, parts, same = i + 1, [], []

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {dict(docs.dtypes)[id_col]}, pieces array<int>, n_pieces bigint, round_trip boolean"
                           ).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model: PieceTransducer, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """(id, text) of encoded rows; null pieces give a null text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if p is None else model.decode(p) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).cast("array<int>"))
    return rows.mapInArrow(run, f"id {dict(encoded.dtypes)[id_col]}, text string").withColumnRenamed("id", id_col)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_texts(spark.read.parquet(table_path(tables_dir, "documents")), load_model())
