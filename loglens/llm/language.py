"""Language identification by rank-order profiles.

A profile ranks the most frequent letter n-grams (one to three letters of any script, word
edges included) of a language. A text gets the language whose profile its own ranking is least
out of place with: ranks are compared n-gram by n-gram, and one that a profile lacks counts
as a whole profile's length. Profiles are fitted on a bounded share of the labelled texts of
each language; every text is read whole when it is identified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize
from loglens.sources.tables import table_path

PROFILE = 300
#: Texts of each language, about, that profiles are fitted on.
FIT_TEXTS = 5_000
#: Characters of a language, about, that are counted at once while fitting.
COUNTED_CHARACTERS = 1 << 20
UNKNOWN = "und"
#: An n-gram's code holds its letters' code points, of 21 bits each; this bit marks those of two letters.
_LETTER_BITS, _PAIR = 21, 1 << 62


@lru_cache(1)
def folded_letters() -> np.ndarray:
    """The lower-case letter of each code point; 0 (a word edge) for one that is no letter."""
    table = np.zeros(0x110000, np.int32)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Ascending codes of a text's n-grams and their occurrences, or None if it has no letter."""
    s = folded_letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    s = np.concatenate(([0], s, [0]))
    s = s[np.concatenate(([True], (s[1:] != 0) | (s[:-1] != 0)))]
    if len(s) < 3:
        return None
    two = s[:-1] << _LETTER_BITS | s[1:]  # with the edge, also single letters
    three = (two[:-1] << _LETTER_BITS | s[2:])[s[1:-1] != 0]
    return np.unique(np.concatenate((two | _PAIR, three)), return_counts=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """``places[i, k]`` is the rank of n-gram ``codes[k]`` in the profile of ``languages[i]``.

    A rank of ``PROFILE`` means that the profile lacks the n-gram; the last column stands for those that all lack.
    """

    languages: list[str]
    codes: np.ndarray
    places: np.ndarray

    def identify(self, text: str | None) -> tuple[str | None, float]:
        """The language of a text and its closeness, from 0 to 1; None if no profile was learned.

        Equally frequent n-grams of the text are ranked by their best place in any profile, then by code.
        """
        found = gram_counts(text) if text else None
        if found is None:
            return UNKNOWN, 0.0
        if not self.languages:
            return None, 0.0
        codes, counts = found
        at = np.searchsorted(self.codes, codes)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != codes] = len(self.codes)
        best = self.places.min(axis=0)[at]
        at = at[np.lexsort((best, -counts))[:PROFILE]]
        apart = np.abs(self.places[:, at] - np.arange(len(at)))
        apart[self.places[:, at] == PROFILE] = PROFILE
        total = apart.sum(axis=1)
        nearest = int(np.argmin(total))
        return self.languages[nearest], float(1 - total[nearest] / (len(at) * PROFILE))


def fit_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 fit_texts: int = FIT_TEXTS) -> LanguageProfiles:
    """Profiles of all languages in ``labelled``; rows without a text or language teach nothing.

    Of a language with more than ``fit_texts`` texts, about that many are used, chosen by a
    hash of the text. Only the profiles themselves reach the driver.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(float(fit_texts)) / F.count("*")).alias("share")))  # a row a language
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = materialize(rows.join(share, "lang").filter(part < F.col("share")).select("text", "lang"))

    def counted(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        if (found := gram_counts("\n".join(texts))) is not None:
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found[0])), *map(pa.array, found)], ["lang", "code", "n"])

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                waiting.setdefault(lang, []).append(text.as_py())
                sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
                if sizes[lang] > COUNTED_CHARACTERS:
                    yield from counted(lang, waiting.pop(lang))
                    del sizes[lang]
        for lang, texts in waiting.items():
            yield from counted(lang, texts)

    totals = sample.mapInArrow(grams, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = totals.withColumn("place", F.row_number().over(order) - 1).filter(F.col("place") < PROFILE).collect()
    languages, codes = sorted({r.lang for r in ranked}), sorted({r.code for r in ranked})
    row, column = ({x: i for i, x in enumerate(xs)} for xs in (languages, codes))
    places = np.full((len(languages), len(codes) + 1), PROFILE, np.int64)
    for r in ranked:
        places[row[r.lang], column[r.code]] = r.place
    return LanguageProfiles(languages, np.array(codes, np.int64), places)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1); a text without letters is ``und`` with score 0."""
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names: the caller's may clash
    at = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.identify(t.as_py()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*names, "lang_pred", "score"])

    plain = docs.toDF(*names)
    fields = ", ".join(f"{n} {t}" for n, t in plain.dtypes)
    return plain.mapInArrow(run, f"{fields}, lang_pred string, score double").toDF(*docs.columns, "lang_pred", "score")


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of all documents, which teaches no profile."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, with profiles learned from the other three quarters."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    profiles = fit_profiles(docs.filter(~is_held_out()))
    return identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
