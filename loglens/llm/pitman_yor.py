"""Language-model scores of whole texts by a hierarchical Pitman-Yor model of words in context.

A text is a sequence of words with one end. A word depends on the word before it, the first one on the
start. Each preceding word is a restaurant whose dishes are the words that follow it; its tables are the
customers of one restaurant of all words, and the tables of that one are spelled byte by byte. So every
text has a probability, also one with words that no training text holds. To compare it with word
counts, which know such words as one event only, ``score`` charges each of them what the model leaves for
all unknown words together; ``spelled_score`` charges each its own spelling, which tells gibberish from
new words. Probabilities are averages over several seatings of ``restaurants``.

1. *Words.* Distinct words are counted and spelled. A letter's context is the ``CONTEXT`` bytes before
   it, the word's opening mark included; the spelling learns from each training word once. Contexts that end in
   the same two bytes are sampled in one task, those of one byte and none, at most 65,536 cells, in between.
2. *Pairs.* Each word is sent to the part of the texts' words that holds its preceding word. Parts are seated
   once to find how many tables serve each word, then again below the restaurant of all words.
   A very frequent preceding word is split over parts, which tell each other their customers and tables
   and therefore keep the first seating.
3. *Scores.* Each part sums up what it knows of each text; the sums are added where the text's other columns are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.llm.restaurants import DISCOUNT, STRENGTH, Restaurants, sample
from loglens.llm.shingles import Words, hashed_words, mix64
from loglens.session import materialize
from loglens.sources.tables import table_path

CONTEXT = 4
#: Words of a part, about; and those that a task deals to the parts at a time.
PART_WORDS, DEALT_WORDS = 3_000_000, 2_000_000
#: Distinct words are merged, spelled and seated in blocks, one for so many bytes of text.
BLOCK_BYTES = 32 << 20
#: Distinct words that a task gathers before it hands them on, about.
GATHERED_WORDS = 500_000
#: Letters in context that one task samples at a time, about.
SEATED_CELLS = 50_000
#: Rounds in which customers of word pairs move before the first sample, and samples.
BURN_IN, SAMPLES = 4, 4
_OPEN, _CLOSE = 0x20, 0x0A  # no word holds these bytes
#: Keys of words have the highest bit set; without it, a key stands for the word as a context.
_WORD = np.uint64(1 << 63)
_END = np.uint64((1 << 64) - 1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each letter of each word after its context, as one number, and each word's letters, its closing mark included."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data, sizes = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.diff(offsets)
    begin = np.cumsum(sizes + 2) - (sizes + 2)
    place = np.arange(int((sizes + 2).sum())) - np.repeat(begin, sizes + 2)
    inside = (place > 0) & (place <= np.repeat(sizes, sizes + 2))
    letters = np.where(place == 0, _OPEN, _CLOSE).astype(np.int64)
    letters[inside] = data[offsets[0]:offsets[-1]]
    spelled = letters.copy()
    for back in range(1, CONTEXT + 1):
        spelled[back:] |= np.where(place[back:] >= back, letters[:-back], 0) << 8 * back
    return spelled[place > 0], sizes + 1


def _distinct(words: Words, teaches: np.ndarray) -> pa.Table:
    """(key, n, uses, word) of some texts' words and ends: uses in texts that teach, and in all."""
    keys, first, at = np.unique(words.hashes | _WORD, return_index=True, return_inverse=True)
    n = np.bincount(at, np.repeat(teaches, np.diff(words.bounds)), len(keys))
    starts, sizes = words.starts[first], words.stops[first] - words.starts[first]
    offsets = np.append(0, np.cumsum(np.append(sizes, 0)))
    source = np.repeat(starts - offsets[:-2], sizes) + np.arange(offsets[-1])
    return pa.table({
        "key": np.append(keys, _END).view(np.int64), "n": np.append(n, teaches.sum()).astype(np.int64),
        "uses": np.append(np.bincount(at, minlength=len(keys)), len(teaches)),
        "word": pa.Array.from_buffers(pa.large_binary(), len(keys) + 1, [
            None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LOWER[words.data[source]])]).cast(pa.binary())})


def _merged(words: pa.Table) -> pa.Table:
    keys, first, at = np.unique(words["key"].to_numpy(), return_index=True, return_inverse=True)
    total = lambda name: np.bincount(at, words[name].to_numpy(), len(keys)).astype(np.int64)
    return pa.table({"key": keys, "n": total("n"), "uses": total("uses"), "word": words["word"].take(pa.array(first))})


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _vocabulary(docs: DataFrame, blocks: int) -> DataFrame:
    """(key, n, uses, word) of all texts."""
    def handed_on(found: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        words = _merged(pa.concat_tables(found))
        block = words["key"].to_numpy() % blocks
        order = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
        packed = [_packed(words.take(pa.array(own)).combine_chunks()) for own in np.split(order, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(block[order[cuts]]), pa.array(packed, pa.binary())], ["block", "words"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            teaches = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            found += [_distinct(w, teaches[w.first:w.first + len(w.bounds) - 1]) for w in hashed_words(batch.column(0))]
            if sum(map(len, found[1:])) > GATHERED_WORDS:
                found = [_merged(pa.concat_tables(found))]
                if len(found[0]) > GATHERED_WORDS:
                    yield from handed_on([found.pop()])
        if found:
            yield from handed_on(found)

    return docs.select("text", "teaches").mapInArrow(run, "block bigint, words binary").groupBy("block").applyInArrow(
        lambda rows: _merged(pa.concat_tables([_unpacked(w) for w in rows["words"].to_pylist()])),
        "key bigint, n bigint, uses bigint, word binary")


def _seat(upper: np.ndarray):
    """Sample the restaurants of whole endings; ``upper`` has the probabilities above them."""
    def run(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("key")
        keys, n = cells["key"].to_numpy(), cells["n"].to_numpy()
        p, tables = sample(keys, n, list(range(CONTEXT + 1, 2, -1)), upper[keys & 0xFFFF], seed=int(keys[0]))
        return pa.table({"key": keys, "p": p, "tables": tables})
    return run


def letter_probabilities(cells: DataFrame) -> DataFrame:
    """(key, p): the probability of each letter in ``cells`` (key, n) after its context."""
    ending = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    groups = cells.groupBy(F.pmod(F.xxhash64(ending), F.lit(1 + cells.count() // SEATED_CELLS)).alias("group"))
    seated = lambda upper: groups.applyInArrow(_seat(upper), "key bigint, p double, tables double")
    rows = seated(np.full(1 << 16, 1 / 256)).groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(
        F.round(F.sum("tables")).cast("bigint").alias("n")).orderBy("key").collect()
    upper = np.full(1 << 16, 1 / 256)
    if rows:
        keys = np.array([r.key for r in rows])
        upper[keys] = sample(keys, np.array([r.n for r in rows]), [2, 1], upper[keys], seed=0)[0]
    return seated(upper).select("key", "p")


def _letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n): letters in context of all words, with their number in distinct words that teach."""
    for batch in batches:
        letters, sizes = _spelled(batch["word"])
        keys, at = np.unique(letters, return_inverse=True)
        n = np.bincount(at, np.repeat(batch["n"].to_numpy() > 0, sizes), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])


def _wanted(words: pa.Table) -> pa.Table:
    keys = np.unique(_spelled(words["word"].combine_chunks())[0])
    return pa.table({"block": pa.repeat(words["block"][0], len(keys)), "key": keys})


def _spell(words: pa.Table, known: pa.Table) -> pa.Table:
    known = known.sort_by("key")
    letters, sizes = _spelled(words["word"].combine_chunks())
    logs = np.log10(known["p"].to_numpy())[np.searchsorted(known["key"].to_numpy(), letters)]
    return words.select(["key", "n", "uses"]).append_column("spelled", pa.array(np.add.reduceat(logs, np.cumsum(sizes) - sizes)))


def spelled_words(docs: DataFrame, blocks: int) -> DataFrame:
    """(key, n, uses, spelled): all words with the log10 probability of their spelling."""
    words = materialize(_vocabulary(docs, blocks)).withColumn("block", F.pmod("key", F.lit(blocks)))
    cells = materialize(words.select("n", "word").mapInArrow(_letters, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")))
    answers = words.groupBy("block").applyInArrow(_wanted, "block bigint, key bigint").join(letter_probabilities(cells), "key")
    return materialize(words.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _spell, "key bigint, n bigint, uses bigint, spelled double"))


def _narrow(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: all lowest bytes first, then the next ones, up to those that the greatest number needs."""
    numbers = np.ascontiguousarray(numbers, np.int64).view(np.uint64)
    width = (int(numbers.max(initial=1)).bit_length() + 7) // 8
    lines = numbers.view(np.uint8).reshape(-1, 8)[:, :width].T
    return len(numbers).to_bytes(8) + bytes([width]) + pa.compress(lines.tobytes(), codec="zstd", asbytes=True)


def _wide(data: bytes) -> np.ndarray:
    size, width = int.from_bytes(data[:8]), data[8]
    numbers = np.zeros((size, 8), np.uint8)
    numbers[:, :width] = np.frombuffer(pa.decompress(data[9:], size * width, codec="zstd", asbytes=True), np.uint8).reshape(width, size).T
    return numbers.reshape(-1).view(np.int64)


def _steps(numbers: np.ndarray) -> bytes:
    """Numbers as differences, which are small for ordered ones."""
    return _narrow(np.diff(numbers.astype(np.int64), prepend=0))


def _walked(data: bytes) -> np.ndarray:
    return np.cumsum(_wide(data))


def _listed(keys: np.ndarray, places: np.ndarray) -> tuple[bytes, bytes]:
    """The keys at ``places``, each once, and where each place's key stands among them."""
    used, at, n = np.unique(places, return_inverse=True, return_counts=True)
    order = np.argsort(-np.frexp(n)[1], kind="stable")  # frequent ones first, those about as frequent in order
    rank = np.empty(len(used), np.int64)
    rank[order] = np.arange(len(used))
    return _steps(keys[used[order]]), _narrow(rank[at])


_DEALT = ("part bigint, deal bigint, contexts binary, before binary, words binary, word binary, "
          "texts binary, lengths binary, teaches binary, columns binary")


def _arrow(columns: str) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def _deal(parts: int, often: Often):
    """Send each word with the one before it to a part, which hears only of texts that have words there."""
    def dealt(deal: int, rows: list[pa.RecordBatch], found: list[np.ndarray], lengths: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        table, lengths = pa.Table.from_batches(rows), np.concatenate(lengths)
        words = np.concatenate(found)
        found.clear()
        order = np.argsort(words)
        words = words[order]
        new = np.diff(words, prepend=~words[:1]) != 0
        keys, word = words[new], np.empty(len(words), np.int32)
        del words
        word[order] = np.cumsum(new, dtype=np.int32) - 1
        before = np.append(np.int32(len(keys) - 1), word[:-1])  # the end of a text is the greatest key, and the start of the next
        split = np.ones(len(keys), np.uint64)
        if len(often.keys):
            at = np.minimum(np.searchsorted(often.keys, keys), len(often.keys) - 1)
            split = np.where(often.keys[at] == keys, often.parts[at], split)
        mixed = mix64(keys)
        part = (mix64(mixed) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)[before]
        at = np.flatnonzero((split > 1)[before])
        part[at] = mix64(mixed[before[at]] + mixed[word[at]] % split[before[at]]) % np.uint64(parts)
        text, teaches = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), table["teaches"].to_numpy()
        order = np.argsort(part, kind="stable")
        cuts = np.append(0, np.cumsum(np.bincount(part, minlength=parts)))
        whole = {"part": ((deal >> 32) + deal % (1 << 32)) % parts, "deal": deal, "lengths": _narrow(lengths),
                 "columns": _packed(table.drop_columns(["teaches"]))}
        yield pa.RecordBatch.from_pylist([whole], schema=schema)
        for number in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[number]:cuts[number + 1]]
            texts, each = np.unique(text[own], return_counts=True)
            row = [int(number), deal, *_listed(keys, before[own]), *_listed(keys, word[own]),
                   _steps(texts), _narrow(each), _narrow(teaches[texts]), None]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=schema)

    schema = _arrow(_DEALT)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal, rows, found, lengths, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in batches:
            for words in hashed_words(batch["text"]):
                rows.append(batch.slice(words.first, len(words.bounds) - 1).drop_columns(["text"]))
                found.append(np.insert(words.hashes | _WORD, words.bounds[1:], _END))
                lengths.append(np.diff(words.bounds) + 1)
                size += len(found[-1])
                if size >= DEALT_WORDS:
                    yield from dealt(deal, rows, found, lengths)
                    deal, rows, found, lengths, size = deal + 1, [], [], [], 0
        if rows:
            yield from dealt(deal, rows, found, lengths)
    return run


class Often(NamedTuple):
    """Words so frequent that they are split as contexts: keys in order, numbers of parts, shares of all words."""

    keys: np.ndarray
    parts: np.ndarray
    shares: np.ndarray


class Part:
    """Word pairs of one part: ``keys`` has its words, and each pair a context, a word, ``n`` customers and their ``tables``."""

    def __init__(self, dealt: list[dict], often: Often) -> None:
        own = [_walked(d[c]).view(np.uint64) for d in dealt for c in ("contexts", "words")]
        self.keys, places = np.unique(np.concatenate(own), return_inverse=True)
        places = np.split(places, np.cumsum([len(o) for o in own[:-1]]))
        pairs, teaches = [], []
        for d, contexts, words in zip(dealt, places[::2], places[1::2]):
            pairs.append(contexts[_wide(d["before"])] * len(self.keys) + words[_wide(d["word"])])
            teaches.append(np.repeat(_wide(d["teaches"]).astype(bool), _wide(d["lengths"])))
        pairs = np.concatenate(pairs)
        pairs, at = np.unique(pairs, return_inverse=True)
        self.at = at.astype(np.int32)
        del at
        self.before, self.word = (of.astype(np.int32) for of in np.divmod(pairs, len(self.keys)))
        self.n = np.bincount(self.at, np.concatenate(teaches), len(pairs)).astype(np.int64)
        self.tables = np.minimum(self.n, 1)
        self.used = np.flatnonzero(np.bincount(self.word, minlength=len(self.keys)))
        #: Contexts that are split, and about how many tables each context has in other parts.
        self.split, self.elsewhere = np.flatnonzero(np.isin(self.keys, often.keys)), np.zeros(len(self.keys))
        heard = np.bincount(self.word, self.n, len(self.keys)) + 1 / len(self.keys)
        self.heard = heard / heard.sum()
        if len(self.split):
            place = np.searchsorted(often.keys, self.keys[self.split])
            self.heard[self.split] = often.shares[place]
            self.elsewhere[self.split] = self.per_context(self.tables)[self.split] * (often.parts[place].astype(float) - 1)
            for _ in self._seat(np.isin(self.before, self.split), self.heard, 1):
                pass

    def per_context(self, of: np.ndarray) -> np.ndarray:
        return np.bincount(self.before, of, len(self.keys))

    def asked(self, blocks: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Keys of the words and of the split contexts, and the places of those that each block of words knows."""
        keys = np.append(self.keys[self.used], self.keys[self.split] ^ _WORD).view(np.int64)
        block = keys % blocks
        order = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
        return keys, dict(zip(block[order[cuts]].tolist(), np.split(order, cuts[1:])))

    def _seat(self, pairs: np.ndarray, parent: np.ndarray, samples: int) -> Iterator[None]:
        """Sample the tables of some contexts' pairs. A single customer sits alone, so only pairs with several take part."""
        several = np.flatnonzero(pairs & (self.n > 1))
        contexts, room = np.unique(self.before[several], return_inverse=True)
        alone = self.per_context(self.n == 1) + self.elsewhere
        house = Restaurants(room, np.random.default_rng(int(self.keys[0] >> np.uint64(1))), alone[contexts])
        above = parent[self.word[several]]
        house.fill(self.n[several], above)
        for turn in range(BURN_IN + samples):
            house.move(above)
            if turn >= BURN_IN:
                self.tables[several] = house.tables()
                yield

    def seatings(self, parent: np.ndarray, samples: int) -> Iterator[None]:
        """Sample ``tables`` several times below each word's probability; split contexts stay as they are."""
        split = np.zeros(len(self.keys), bool)
        split[self.split] = True
        return self._seat(~split[self.before], parent, samples)


_ASKED = "block bigint, part bigint, keys binary, customers binary, tables binary"


def _first_seating(often: Often, blocks: int):
    """Ask each block of words about a part's words and split contexts; say what customers and tables those have there."""
    def run(dealt: pa.Table) -> pa.Table:
        rows, out = [d for d in dealt.to_pylist() if d["columns"] is None], []
        if rows:
            part = Part(rows, often)
            for _ in part.seatings(part.heard, 1):
                pass
            served = np.bincount(part.word, part.tables, len(part.keys))[part.used]
            customers = np.append(served, part.per_context(part.n)[part.split])
            tables = np.append(0 * served, part.per_context(part.tables)[part.split])
            keys, places = part.asked(blocks)
            out = [{"block": block, "part": rows[0]["part"], "keys": _steps(keys[at]), "customers": _narrow(customers[at].astype(np.int64)),
                    "tables": _narrow(tables[at].astype(np.int64))} for block, at in places.items()]
        return pa.Table.from_pylist(out, schema=_arrow(_ASKED))
    return run


_ANSWER = ("part bigint, block bigint, all_customers bigint, all_tables double, "
           "n binary, customers binary, tables binary, spelled binary")


def _seat_words(parts: int, blocks: int):
    """Seat the restaurant of all words, a block of them at a time, and answer each part in the order in which it asked."""
    def run(asked: pa.Table, words: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        own = [_walked(a["keys"]) for a in rows]
        keys, at = np.unique(np.concatenate(own), return_inverse=True)
        total = lambda name: np.bincount(at, np.concatenate([_wide(a[name]) for a in rows]), len(keys)).astype(np.int64)
        customers, tables = total("customers"), total("tables") * SAMPLES  # tables of all samples
        words = words.sort_by("key")
        is_word = keys < 0
        n, spelled = np.zeros(len(keys), np.int64), np.zeros(len(keys))
        place = np.searchsorted(words["key"].to_numpy(), keys[is_word])
        n[is_word], spelled[is_word] = words["n"].to_numpy()[place], words["spelled"].to_numpy()[place]
        # Words are dealt to blocks by hash: the others hold as many tables each.
        known = np.flatnonzero(is_word & (customers > 0))
        house = Restaurants(np.zeros(len(known), np.int64), np.random.default_rng(int(keys[0]) & 0xFFFFFFFF))
        above = 10.0 ** spelled[known] * blocks
        house.fill(customers[known], above)
        for turn in range(BURN_IN + SAMPLES):
            house.move(above)
            if turn >= BURN_IN:
                tables[known] += house.tables()
        # Every part hears of the customers and tables of the whole block.
        everyone = {"block": rows[0]["block"], "all_customers": int(customers[known].sum()), "all_tables": tables[known].sum() / SAMPLES}
        out = {part: {"part": part, **everyone} for part in range(parts)}
        for a, mine in zip(rows, np.split(at, np.cumsum([len(o) for o in own[:-1]]))):
            elsewhere = tables[mine] - SAMPLES * _wide(a["tables"])  # a part knows its own tables of a split context
            out[a["part"]] |= {"n": _narrow(n[mine]), "customers": _narrow(customers[mine]), "tables": _narrow(elsewhere),
                               "spelled": _narrow(spelled[mine].view(np.int64))}
        return pa.Table.from_pylist(list(out.values()), schema=_arrow(_ANSWER))
    return run


#: Sums of logarithms are kept as multiples of this, so that they take few bytes and any order gives the same.
_GRAIN = 2.0 ** -32
#: Each sum is listed once: with many parts, most are those of a single word or pair.
_SUMS = ("deal bigint, texts binary, lengths binary, columns binary, known binary, "
         "bases binary, base binary, scores binary, score binary, spelled binary")


def _score_part(often: Often, blocks: int, tokens: int, distinct: int, unknown: float):
    """Sums of each part for each text that has words there."""
    schema = _arrow(_SUMS)

    def run(dealt: pa.Table, answers: pa.Table) -> pa.Table:
        rows = dealt.to_pylist()
        out = [{"deal": d["deal"], "lengths": d["lengths"], "columns": d["columns"]} for d in rows if d["columns"] is not None]
        rows = [d for d in rows if d["columns"] is None]
        if rows:
            part, answers = Part(rows, often), answers.sort_by("block").to_pylist()
            all_customers, all_tables = (sum(a[c] for a in answers) for c in ("all_customers", "all_tables"))
            keys, places = part.asked(blocks)
            order = np.concatenate([places[a["block"]] for a in answers if a["n"] is not None])

            def answered(name: str) -> np.ndarray:
                found = np.empty(len(keys), np.int64)
                found[order] = np.concatenate([_wide(a[name]) for a in answers if a["n"] is not None])
                return found

            n, customers, tables, spelled = answered("n"), answered("customers"), answered("tables") / SAMPLES, answered("spelled").view(float)
            used, at = part.used, slice(len(part.used))
            known = np.zeros(len(part.keys), bool)
            base, parent, own = np.zeros(len(known)), np.ones(len(known)), np.zeros(len(known))
            known[used] = n[at] > 0
            base[used] = np.log10((n[at] + 0.5) / (tokens + 0.5 * (distinct + 1)))
            own[used] = np.where(n[at] > 0, 0, spelled[at] - math.log10(unknown))
            parent[used] = (customers[at] - DISCOUNT * tables[at] + (STRENGTH + DISCOUNT * all_tables) * np.where(
                n[at] > 0, 10.0 ** spelled[at], unknown)) / (STRENGTH + all_customers)
            at, everyone = slice(len(part.used), None), part.per_context(part.n)
            everyone[part.split], part.elsewhere[part.split] = customers[at], tables[at]
            p = np.zeros(len(part.n))
            for _ in part.seatings(parent, SAMPLES):
                opening = STRENGTH + DISCOUNT * (part.per_context(part.tables) + part.elsewhere)
                p += (part.n - DISCOUNT * part.tables + opening[part.before] * parent[part.word]) / (STRENGTH + everyone)[part.before] / SAMPLES
            logs, start = np.log10(p), 0
            for d in rows:
                each = _wide(d["lengths"])
                pair = part.at[start:start + int(each.sum())]
                start += len(pair)
                text, word = np.repeat(np.arange(len(each)), each), part.word[pair]
                total = lambda of: np.bincount(text, of, len(each))
                listed = lambda of: _listed(*np.unique(np.rint(total(of) / -_GRAIN).astype(np.int64), return_inverse=True))
                row = [d["deal"], d["texts"], None, None, _narrow(total(known[word]).astype(np.int64)),
                       *listed(base[word]), *listed(logs[pair]), _narrow(total(own[word]).view(np.int64))]
                out.append(dict(zip(schema.names, row)))
        return pa.Table.from_pylist(out, schema=schema)
    return run


def _add_up(names: list[str]):
    """The texts of one deal: their own columns and the sums of all parts."""
    def run(sums: pa.Table) -> pa.Table:
        rows = sums.to_pylist()
        whole = next(d for d in rows if d["columns"] is not None)
        columns, lengths = _unpacked(whole["columns"]), _wide(whole["lengths"])
        known, base, score, spelled = np.zeros(len(lengths), np.int64), *np.zeros((3, len(lengths)))
        for d in rows:
            if d["columns"] is None:
                texts = _walked(d["texts"])
                known[texts] += _wide(d["known"])
                base[texts] -= _walked(d["bases"])[_wide(d["base"])] * _GRAIN
                score[texts] -= _walked(d["scores"])[_wide(d["score"])] * _GRAIN
                spelled[texts] += _wide(d["spelled"]).view(float)
        return pa.table([*columns.columns, *map(pa.array, (lengths, known, base, score, score + spelled))], names=names)
    return run


def score_texts(docs: DataFrame, teaches: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with model scores learned from the rows for which ``teaches`` holds.

    Adds ``n_tokens`` (words and the end), ``n_known`` (tokens that a training text holds),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts), ``score`` (log10
    probability by the model, each word after the one before it, unknown words as one event) and ``spelled_score``
    (unknown words spelled out). A null or empty text is an end alone. Rows are scored one by one, repeated
    ones too; the same rows give the same model under any partitioning.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names: the caller's may clash
    text = names[docs.columns.index(text_col)]
    plain = docs.withColumn("", F.coalesce(teaches, F.lit(False))).toDF(*names, "teaches").withColumn(
        "text", F.coalesce(F.col(text).cast("string"), F.lit(""))).drop(text)
    kept = [c for c in names if c != text]
    blocks = 1 + plain.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // BLOCK_BYTES
    words = spelled_words(plain, blocks)
    known = F.col("n") > 0
    tokens, distinct, uses, held = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (
        F.col("n"), known.cast("bigint"), F.col("uses"), F.when(known, F.pow(F.lit(10.0), "spelled"))))).first()
    parts = 1 + uses // PART_WORDS
    split = words.filter(F.col("uses") > PART_WORDS // 4).select("key", "uses").collect()  # at most four for each part
    split.sort(key=lambda r: r.key)  # all negative, so in the order of unsigned keys too
    often = Often(np.array([r.key for r in split], np.int64).view(np.uint64),
                  np.array([1 + 4 * r.uses // PART_WORDS for r in split], np.uint64), np.array([r.uses / uses for r in split]))

    dealt = plain.select(*kept, "teaches", "text").mapInArrow(_deal(parts, often), _DEALT)
    block = F.pmod("key", F.lit(blocks)).alias("block")
    answers = dealt.groupBy("part").applyInArrow(_first_seating(often, blocks), _ASKED).groupBy("block").cogroup(
        words.groupBy(block)).applyInArrow(_seat_words(parts, blocks), _ANSWER)
    sums = dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        _score_part(often, blocks, tokens, distinct, max(1 - held, 1e-12)), _SUMS)
    schema = T.StructType([plain.schema[c] for c in kept]).add("n_tokens", "long").add("n_known", "long")
    for name in ("base_score", "score", "spelled_score"):
        schema.add(name, "double")
    rows = sums.groupBy("deal").applyInArrow(_add_up(schema.names), schema)
    return rows.select(*kept, "n_tokens", "n_known", F.lit(tokens).cast("bigint"), "base_score", "score", "spelled_score").toDF(
        *[c for c in docs.columns if c != text_col], "n_tokens", "n_known", "train_tokens", "base_score", "score", "spelled_score")


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of all documents, which teaches nothing."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 1, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's and the smoothed word counts' log10 probability of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return score_texts(docs, ~is_held_out()).select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "spelled_score")
