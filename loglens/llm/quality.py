"""Quality rules: a table of thresholds compiled into one Spark projection.

All measures are built-in column functions over the whole text; no user function runs.
Words are runs of characters outside ``[\\x20\\x09-\\x0D]``; null has none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.tables import table_path

_SPACE = " \t\n\x0b\x0c\r"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = """the of and to in a is that for it with as was on be by this are or an at from
    le la les des et en un une du est que pour dans qui au par sur pas avec
    der die das und von den mit ein eine zu für ist im dem nicht auf auch sich
    el los las y que una del por con para se su al lo como""".split()
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
#: (measure, divisor, least, most): a row passes if measure / divisor lies within the bounds.
#: A rule without a divisor bounds the measure itself; one with a divisor of 0 passes.
RULES: list[tuple[str, str | None, float | None, float | None]] = [
    ("n_words", None, 50, None),
    ("n_repeat_words", "n_words", None, 0.5),
    ("word_chars", "n_words", 2, 14),
    ("n_symbols", "n_words", None, 0.2),
    ("n_stop_words", "n_covered_words", 0.01, None),
    ("n_dup_lines", "n_lines", None, 0.5),
]
MEASURES = ["n_words", "word_chars", "n_symbols", "n_stop_words", "n_covered_words", "n_lines", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the measures that rules may name.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    ``n_stop_words`` (in either case), ``n_covered_words`` (``n_words``, or 0 if ``lang_col`` names
    a language without stop words here; an unknown one counts as covered), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier line), ``n_repeat_words`` (words inside three-word windows that occur twice or
    more in the text, the first occurrence included). Columns of these names give way to the measures.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names: the caller's may clash
    own = dict(zip(docs.columns, names))
    plain = docs.toDF(*names).withColumn("_text", F.coalesce(F.col(own[text_col]).cast("string"), F.lit("")))
    bare = F.btrim("_text", F.lit(_SPACE))
    lang = F.lower(F.regexp_extract(F.col(own[lang_col]).cast("string"), "^[A-Za-z]+", 0)) if lang_col in own else F.lit(None)
    covered_lang = F.coalesce(lang.isin("", "und", *STOP_WORD_LANGUAGES), F.lit(True))
    split = plain.withColumn("_words", F.when(bare == "", F.array().cast("array<string>")).otherwise(
        F.split(bare, r"[\x20\x09-\x0D]+")))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.char_length(F.regexp_replace("_text", r"[^#*$%&|<>]+", "")).cast("bigint"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("bigint"),
        "_lines": lines,
        # A window's hash with its position in the low bits: sorting brings equal windows together.
        "_bits": F.length(F.bin(F.size("_words")))})
    windows = counted.withColumns({
        "n_covered_words": F.when(covered_lang, F.col("n_words")).otherwise(0),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": F.expr("""sort_array(slice(transform(_words, (w, i) ->
            shiftleft(xxhash64(w, get(_words, i + 1), get(_words, i + 2)), _bits) | i),
            1, greatest(size(_words) - 2, 0)))""")})
    repeats = windows.withColumn("_repeats", F.expr("""transform(filter(_windows, (x, i) ->
            coalesce(shiftrightunsigned(x ^ get(_windows, i - 1), _bits) = 0, false)
            or coalesce(shiftrightunsigned(x ^ get(_windows, i + 1), _bits) = 0, false)),
            x -> x & (shiftleft(1L, _bits) - 1))"""))
    covered = F.expr("""size(array_distinct(concat(_repeats, transform(_repeats, p -> p + 1),
                                                  transform(_repeats, p -> p + 2))))""")
    kept = {n: c for c, n in own.items() if c not in MEASURES}
    return repeats.withColumn("n_repeat_words", covered.cast("bigint")).select(*kept, *MEASURES).toDF(*kept.values(), *MEASURES)


def apply_rules(measured: DataFrame, rules=tuple(RULES), out: str = "kept") -> DataFrame:
    """Add ``out``: whether a row passes every rule of the table."""
    tests = []
    for name, divisor, least, most in rules:
        value, unit = F.col(name), F.col(divisor) if divisor else F.lit(1)
        if least is not None:
            tests.append((unit == 0) | (value >= least * unit))
        if most is not None:
            tests.append((unit == 0) | (value <= most * unit))
    return measured.withColumn(out, reduce(lambda a, b: a & b, tests, F.lit(True)))


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts under 50 words or mostly made of repeated phrases; ``kept``
    asks for all rules.
    """
    docs = measure(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "n_stop_words", "n_lines")
