"""SentencePiece models as weighted finite-state transducers.

The normaliser (spaces become ``▁``, with one in front) and the vocabulary with its byte
fallback are compiled into arcs from text to pieces. A text is composed with them chunk by
chunk and the path of least total weight (the tropical semiring) is its encoding:

* unigram models: an arc weighs the negative log-probability of its piece;
* BPE models: the state remembers the last piece, and an arc exists only if merging the two
  pieces' characters by the model's priorities gives just these pieces back. An encoding all
  of whose neighbours pass is the one that BPE produces, so one path has a finite weight.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
#: Entries of the tables of encoded chunks, words and checked neighbours; each keeps up to twice as many.
CACHED = {"chunks": 25_000, "words": 150_000, "joined": 100_000}


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            value: int | bytes = varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            value = data[at:at + size]
            at += size
        yield tag >> 3, value


class _Table(dict):
    """A dictionary that computes missing entries and never outgrows twice its bound.

    Once full it becomes the old generation, from which entries still in use move on.
    """

    def __init__(self, compute, bound: int):
        super().__init__()
        self.compute, self.bound, self.old = compute, bound, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.bound:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


@lru_cache(maxsize=1)
def compile_model(model: bytes) -> PieceTransducer:
    """The transducer of a model; a process keeps the last one, with its tables, for its next tasks."""
    return PieceTransducer(model)


class PieceTransducer:
    """Encoder and decoder compiled from the bytes of a ``.model`` file.

    Models with a character map or user-defined pieces are refused, as they need rewriting
    rules beyond those compiled here.
    """

    def __init__(self, model: bytes):
        self.model = model
        self.kind, self.prefix, self.squeeze = UNIGRAM, True, True
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.surfaces: list[bytes] = []
        self.bytes: dict[int, int] = {}
        self.unknown = 0
        for number, value in _fields(model):
            if number == 1:
                self._add_piece({k: v for k, v in _fields(value)})
            elif number == 2:
                self.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                rules = dict(_fields(value))
                if rules.get(2):
                    raise ValueError("the model's normaliser has a character map, which is not supported")
                self.prefix, self.squeeze = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.longest = max(map(len, self.ids), default=1)
        self.reach: dict[str, int] = {}  # length of the longest piece by its first two characters
        for piece in self.ids:
            self.reach[piece[:2]] = max(len(piece), self.reach.get(piece[:2], 1))
        self.least = min(self.scores.values(), default=0.0) - 10
        # No piece goes on after a word's end in most models; words are then independent.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.by_line = not any("\n" in p for p in self.ids)
        self.joined = _Table(self._stay_apart, CACHED["joined"])
        self.chunks = _Table(self._encode_chunk, CACHED["chunks"])
        self.words = _Table(lambda word: self._encode_chunk(SPACE + word), CACHED["words"])

    def __reduce__(self):
        return compile_model, (self.model,)

    def _add_piece(self, fields: dict) -> None:
        piece, kind, n = fields[1].decode(), fields.get(3, NORMAL), len(self.surfaces)
        surface = piece.replace(SPACE, " ").encode()
        if kind == USER_DEFINED:
            raise ValueError("user-defined pieces are not supported")
        if kind == BYTE:
            self.bytes[int(piece[3:5], 16)] = n
            surface = bytes([int(piece[3:5], 16)])
        elif kind == UNKNOWN:
            self.unknown, surface = n, " ⁇ ".encode()
        elif kind == CONTROL:
            surface = b""
        elif kind == NORMAL:
            self.ids[piece], self.scores[piece] = n, struct.unpack("<f", fields.get(2, bytes(4)))[0]
        self.surfaces.append(surface)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging by priority leaves of a short text."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = -inf, -1
            for i in range(len(parts) - 1):
                if (score := scores.get(parts[i] + parts[i + 1], -inf)) > best:
                    best, at = score, i
            if at < 0:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        return self.merged(pair[0] + pair[1]) == [p for p in pair if p]

    def _encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids along the path of least weight through one chunk of normalised text."""
        path = self._finite_path(chunk) if self.kind == BPE else self._lightest_path(chunk)
        if all(p in self.ids for p in path):
            return tuple([self.ids[p] for p in path])
        return tuple(chain.from_iterable(map(self._arc_ids, path)))

    def _finite_path(self, chunk: str) -> list[str]:
        """The one path whose neighbours all stay apart, searched from the longest arcs down.

        Every beginning of the chunk has only one such path too, so a place from which no arc
        leads on is never entered again.
        """
        n, reach, ids, joined = len(chunk), self.reach, self.ids, self.joined
        path, closed, last, at, end = [], set(), "", 0, min(n, reach.get(chunk[:2], 1))
        while at < n:
            while end > at:
                piece = chunk[at:end]
                if (piece in ids or end == at + 1) and end not in closed and joined[last, piece]:
                    break
                end -= 1
            if end > at:
                path.append(piece)
                last, at = piece, end
                end = min(n, at + reach.get(chunk[at:at + 2], 1))
            else:
                closed.add(at)
                end = at - 1
                at -= len(path.pop())
                last = path[-1] if path else ""
        return path

    def _lightest_path(self, chunk: str) -> list[str]:
        n, ids, scores = len(chunk), self.ids, self.scores
        cost, last = [0.0] + [inf] * n, [""] * (n + 1)
        for end in range(1, n + 1):
            for start in range(max(0, end - self.longest), end):
                piece = chunk[start:end]
                if piece in ids or start == end - 1:
                    total = cost[start] - scores.get(piece, self.least)
                    if total < cost[end]:
                        cost[end], last[end] = total, piece
        path, end = [], n
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _arc_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")] if self.bytes else [self.unknown]

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of a whole text; none for a null or empty one."""
        text = (text or "").replace(SPACE, " ")
        if self.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        if not text:
            return []
        text = " " * self.prefix + text
        if not self.by_word:
            return list(self._encode_chunk(text.replace(" ", SPACE)))
        out: list[int] = []
        for k, line in enumerate(text.split("\n") if self.by_line else [text]):
            if k:
                out += self._arc_ids("\n")
            first, *words = line.split(" ")
            if "" in words:  # several spaces in a row belong to one chunk
                found = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", line.replace(" ", SPACE))
                out += chain.from_iterable(map(self.chunks.__getitem__, found))
            else:
                out += self.chunks[first] if first else ()
                out += chain.from_iterable(map(self.words.__getitem__, words))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of a list of piece ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text
