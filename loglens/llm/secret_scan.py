"""Secret scan: known credential forms, and values in credential contexts rated by guess cost.

Three patterns find assigned credentials, access keys and long hexadecimal strings. Beyond
them, a value that follows a credential word ("pwd: ...", "passphrase is ...") counts as a
secret if guessing it takes many tries. The cost is the cheapest way to cut the value into
common words, dates, repeats, keyboard walks and brute-force characters, found by dynamic
programming, so ``hunter2`` or ``password123`` cost little and ``vK9#tq2!Lm`` much. Which
words are common is counted over all documents, so "the token is invalid" holds no secret.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import materialize
from loglens.sources.tables import table_path

KINDS = ("assign", "access", "hex", "guess")
#: log10 of the guesses from which a value counts as a secret.
MIN_GUESSES = 8.0
#: Common parts of chosen passwords, most frequent first.
COMMON_WORDS = """password admin welcome login master letmein monkey dragon qwerty iloveyou sunshine princess
    football baseball shadow secret superman batman trustno hello freedom whatever test user guest root pass
    changeme default example sample token string none null true false value hunter love summer winter spring
    autumn monday friday january october computer internet server database company""".split()
#: Words that state something about a credential in prose, known whatever the documents are.
PROSE_WORDS = """required invalid missing incorrect wrong correct valid expired optional hidden stored encrypted hashed
    changed shared needed empty unknown unique public private secure protected generated provided available included
    revoked rejected accepted stolen leaked forgotten weak strong case-sensitive mandatory disabled enabled""".split()
#: Words of the documents, at most, that are ranked and sent to all tasks: about 5 MB in each.
CORPUS_WORDS = 50_000
#: Letters of the longest word that is ranked, and documents that have it at least.
WORD_LETTERS, WORD_DOCUMENTS = 24, 2
#: Distinct words that a task counts before it passes its counts on.
COUNTED_WORDS = 200_000
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CONTEXT = re.compile(
    r"""(?<![A-Za-z])(?:pass(?:word|wd|phrase|code)|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key)["']?"""
    r"""(?:\x20*(?:[:=]|=>)\x20*|\x20+is\x20+)["']?([^\s"'<>]{6,})""", re.A | re.I)
_TRIGGERS = ("pass", "pwd", "secret", "token", "api", "credential", "private")
_DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
_LEET = str.maketrans("@4301!$57", "aaeoiisst")
_RANKS = {w: i + 1 for i, w in enumerate(COMMON_WORDS + PROSE_WORDS)}
_WORD = re.compile(r"(?<![\w-])[^\W\d_]+(?:-[^\W\d_]+)*(?![\w-])")
_NEXT = {a + b for row in KEYBOARD_ROWS for a, b in zip(row, row[1:])} | {b + a for row in KEYBOARD_ROWS for a, b in zip(row, row[1:])}


def _brute_force(c: str) -> float:
    return log10(10 if c.isdigit() else 26 if c.isalpha() else 33)


def guess_cost(value: str, ranks: Mapping[str, int] = _RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs, given the ranks of common words."""
    plain = value.lower().translate(_LEET) if len(value.lower()) == len(value) else value
    low = value.lower() if len(plain) == len(value.lower()) else value
    n = len(value)
    dates: dict[int, list[int]] = {}
    for i in range(n):
        if value[i].isdigit() and (m := _DATE.match(value, i)):
            dates.setdefault(m.end(), []).append(i)
    best = [0.0] * (n + 1)
    repeat = walk = 0  # where the run of one character and the keyboard walk that end here begin
    for j in range(1, n + 1):
        c = value[j - 1]
        cost = best[j - 1] + _brute_force(c)
        if j > 1 and c != value[j - 2]:
            repeat = j - 1
        if j > 1 and low[j - 2:j] not in _NEXT:
            walk = j - 1
        if j - repeat >= 3:
            cost = min(cost, best[repeat] + _brute_force(c) + log10(j - repeat))
        if j - walk >= 3:
            cost = min(cost, best[walk] + log10(94 * (j - walk)))
        for i in dates.get(j, ()):
            cost = min(cost, best[i] + log10(365 * 100))
        for i in range(max(0, j - WORD_LETTERS), j - 2):
            if rank := ranks.get(plain[i:j]):
                forms = 1 + (value[i:j] != low[i:j]) + (low[i:j] != plain[i:j])
                cost = min(cost, best[i] + log10(rank * 2**forms))
        best[j] = cost
    return best[n]


def word_ranks(docs: DataFrame, text_col: str = "text", words: int = CORPUS_WORDS) -> dict[str, int]:
    """Ranks of the common words and of at most ``words`` words by the number of documents that have them.

    Values in credential contexts are not counted, so a password does not become a word by being
    repeated. Words as frequent as the first one beyond the limit, within a tenth, are left out with it.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def state() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                low = text.lower()
                if any(t in low for t in _TRIGGERS):
                    low = _CONTEXT.sub(" ", text).lower()
                counts.update({w for w in _WORD.findall(low) if 3 <= len(w) <= WORD_LETTERS})
                if len(counts) > COUNTED_WORDS:
                    yield state()
                    counts.clear()
        yield state()

    texts = docs.select(F.col(text_col).cast("string").alias("text")).dropna()
    counted = materialize(texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= WORD_DOCUMENTS).withColumn("level", F.floor(8 * F.log2("n")).cast("int")))
    least, total = None, 0
    for r in sorted(counted.groupBy("level").count().collect(), reverse=True):  # a few hundred levels
        total += r["count"]
        if total > words:
            break
        least = r.level
    found = counted.filter(F.col("level") >= least).collect() if least is not None else []
    ranked = {r.word: i + 1 for i, r in enumerate(sorted(found, key=lambda r: (-r.n, r.word)))}
    return ranked | {w: min(rank, ranked.get(w, rank)) for w, rank in _RANKS.items()}


def find_secrets(text: str | None, min_guesses: float = MIN_GUESSES, ranks: Mapping[str, int] = _RANKS) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of all secrets in code points, in order."""
    if not text:
        return []
    low, found = text.lower(), []
    if any(t in low for t in _TRIGGERS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        known = [(a, b) for a, _, b in found]
        found += [(m.start(1), 3, m.end(1)) for m in _CONTEXT.finditer(text)
                  if not any(a < m.end(1) and m.start(1) < b for a, b in _around(known, m.start(1), m.end(1)))
                  and guess_cost(m[1], ranks) >= min_guesses]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _around(spans: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """The sorted, disjoint ``spans`` that may touch [start, end)."""
    from bisect import bisect_left
    return spans[max(0, bisect_left(spans, (start, 0)) - 1):bisect_left(spans, (end, 0))]


def scan_secrets(docs: DataFrame, text_col: str = "text", min_guesses: float = MIN_GUESSES) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end); a null text has none.

    Positions are code points, the end is exclusive. Spans of one kind do not overlap.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text_col))
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names: the caller's may clash
    at = docs.columns.index(text_col)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[(KINDS[k], a, b) for a, k, b in find_secrets(t.as_py(), min_guesses, ranks.value)] for t in batch.column(at)]
            rows = [[{"kind": k, "start": a, "end": b} for k, a, b in f] for f in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*names, "secrets"])

    plain = docs.toDF(*names)
    fields = ", ".join(f"{n} {t}" for n, t in plain.dtypes)
    return plain.mapInArrow(run, f"{fields}, secrets array<struct<kind:string,start:int,end:int>>").toDF(*docs.columns, "secrets")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, all spans, and a digest of the patterns' spans."""
    found = scan_secrets(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    spans = lambda xs: F.array_join(F.transform(xs, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(spans(F.filter("secrets", lambda x: x["kind"] != "guess")), 256).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"), count("guess").alias("n_guess"))
