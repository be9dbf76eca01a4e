"""Benchmark decontamination over a distributed positional inverted index.

Words are runs of ``[0-9a-z]`` and non-ASCII characters after A-Z are lower-cased. Every
``WINDOW`` consecutive words of a benchmark item, or the whole of a shorter one, form a
window to look for in the training texts:

1. count how often each benchmark word occurs in the corpus;
2. choose the two rarest words of each window and store their postings (row, word, position);
3. shift both lists by the words' offsets and intersect them, which leaves few places;
4. compare the words there with the item and keep the exact occurrences.

Only DataFrame functions are used. Rows with a null id or text take part: a null text has no
words, and rows that share an id are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize
from loglens.sources.tables import table_path

WINDOW = 13
#: Word tables up to this many rows are sent to every executor; larger ones are shuffled.
BROADCAST_WORDS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    """Words in their own case; an empty string stands where the text starts or ends without one."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(word: Column) -> Column:
    # lower() is much faster than translate(), but changes letters beyond A-Z too.
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, _UPPER, _LOWER))


def _words(text: Column) -> Column:
    return _split(F.translate(text, _UPPER, _LOWER))


def _checked(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_WORDS else table


def _tokens(docs: DataFrame) -> DataFrame:
    """(row, pos, word) of every word; ``docs`` has (row, text)."""
    return docs.select("row", F.posexplode(_split(F.col("text"))).alias("pos", "word")).withColumn("word", _lower(F.col("word")))


def postings(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The positional index of ``words`` (word): one (row, pos, word) for each occurrence."""
    return materialize(_tokens(docs).join(_checked(words), "word").select("row", "pos", "word"))


def near_pairs(index: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """Proximity search: places where the words of ``pairs`` (first, second) stand at most ``within`` apart.

    Returns (row, first, second, first_pos, second_pos), in either order of the words. Lists are
    joined in stretches of ``within`` positions, so far-apart occurrences never meet.
    """
    block = F.floor(F.col("pos") / within)
    left = index.select("row", F.col("word").alias("first"), F.col("pos").alias("first_pos"),
                        F.explode(F.array(block - 1, block, block + 1)).alias("block"))
    right = index.select("row", F.col("word").alias("second"), F.col("pos").alias("second_pos"), block.alias("block"))
    apart = F.abs(F.col("first_pos") - F.col("second_pos"))
    return (left.join(pairs.distinct(), "first").join(right, ["row", "block", "second"])
            .filter((apart <= within) & (apart > 0)).select("row", "first", "second", "first_pos", "second_pos"))


def _anchors(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """(item, p1, w1, p2, w2): the places and words of the rarest two words of the items' windows.

    Windows with a word that the corpus lacks are left out.
    """
    placed = items.select("item", F.size("words").alias("n"), F.posexplode("words").alias("p", "word"))
    vocabulary = placed.select("word").distinct()
    seen = materialize(_tokens(docs).join(_checked(vocabulary), "word").groupBy("word").agg(F.count("*").alias("seen")))
    last = F.greatest(F.col("n") - window, F.lit(0))
    starts = F.sequence(F.greatest(F.col("p") - window + 1, F.lit(0)), F.least(F.col("p"), last))
    in_window = placed.join(seen, "word", "left").select("item", "p", "word", "seen", F.explode(starts).alias("start"))
    rank = Window.partitionBy("item", "start").orderBy(F.col("seen").asc_nulls_first(), "p")
    two = in_window.withColumn("rank", F.row_number().over(rank)).filter("rank <= 2")
    both = two.groupBy("item", "start").agg(
        F.min(F.struct("rank", "p", "word", "seen")).alias("a"), F.max(F.struct("rank", "p", "word", "seen")).alias("b"))
    return both.filter("a.seen is not null").select(
        "item", F.col("a.p").alias("p1"), F.col("a.word").alias("w1"), F.col("b.p").alias("p2"),
        F.col("b.word").alias("w2")).distinct()


def occurrences(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places in ``docs`` (row, text) where an item of ``items`` (item, words) may stand.

    Returns (row, item, start): the item's first word would be at position ``start``. Every
    exact occurrence of a window is among them.
    """
    anchors = materialize(_anchors(items, docs, window))
    words = anchors.select(F.col("w1").alias("word")).union(anchors.select("w2")).distinct()
    index = postings(docs, words)
    first = index.withColumnRenamed("word", "w1").join(anchors, "w1").select(
        "row", "item", (F.col("pos") - F.col("p1")).alias("start"), "p2", F.col("w2").alias("word"))
    second = first.withColumn("pos", F.col("start") + F.col("p2"))
    return second.join(index, ["row", "word", "pos"], "left_semi").select("row", "item", "start").distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with the benchmark material in it.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``items`` (sorted ids,
    as strings, of the items with occurring windows) and ``contaminated`` (hits are a twentieth
    of the words or more). Columns of these names give way to the new ones.
    """
    item_words = F.filter(_words(F.col(item_text)), lambda w: w != "")
    items = materialize(benchmark.select(F.col(item_col).cast("string").alias("id"), item_words.alias("words"))
                        .filter("size(words) > 0").distinct().withColumn("item", F.xxhash64("id", "words")))
    texts = docs.select(F.xxhash64(F.col(id_col)).alias("row"), F.col(text_col).alias("text"))
    found = (occurrences(texts, items, window).groupBy("row", "item").agg(F.collect_list("start").alias("starts"))
             .join(items, "item").groupBy("row").agg(F.collect_list(F.struct("id", "starts", "words")).alias("_places")))

    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
                        F.xxhash64(F.col(id_col)).alias("_row"), F.col(text_col).alias("_text"))
    joined = keyed.join(found, keyed._row == found.row, "left").withColumn(
        "_words", F.when(F.col("_places").isNull(), _split(F.col("_text"))).otherwise(_words(F.col("_text"))))
    ends = (F.get("_words", F.lit(0)) == "").cast("int") + (
        (F.size("_words") > 1) & (F.element_at("_words", -1) == "")).cast("int")
    exact = F.expr(f"""transform(_places, x -> struct(x.id as id, flatten(flatten(transform(x.starts, start -> transform(
        filter(sequence(0, greatest(size(x.words) - {window}, 0)), s -> start + s >= 0 and
               slice(_words, start + s + 1, least(size(x.words), {window})) = slice(x.words, s + 1, {window})),
        s -> sequence(start + s, start + s + least(size(x.words), {window}) - 1))))) as hits))""")
    judged = joined.select("_doc", (F.size("_words") - ends).cast("bigint").alias("n_words"),
                           F.filter(F.coalesce(exact, F.expr("array()")), lambda x: F.size(x["hits"]) > 0).alias("_exact"))
    judged = judged.select("_doc", "n_words",
                           F.size(F.array_distinct(F.flatten("_exact.hits"))).cast("bigint").alias("n_hit"),
                           F.array_sort(F.array_distinct("_exact.id")).alias("items"))
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("n_words", "n_hit", "items", "contaminated")]
    return judged.select(*kept, "n_words", "n_hit", "items",
                         ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents; the found items are also stated by their SHA-256."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
