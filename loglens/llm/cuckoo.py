"""A cuckoo filter that grows by parts: approximate sets with insertion and deletion."""

from __future__ import annotations

import numpy as np

from loglens.llm.shingles import mix64

SLOTS, KICKS = 4, 200


class CuckooFilter:
    """Set of 16-byte keys kept as 16-bit fingerprints in two possible buckets each.

    It never misses a key that it holds; it takes about 1 in 8,000 others for held ones.
    When a part is full, a new one of twice the size is opened. Remove only held keys, and fill a
    filter of several parts anew instead: another key's equal fingerprint may stand in an earlier part.
    """

    def __init__(self, parts: list[bytes] | None = None):
        self.parts = [np.frombuffer(p, np.uint16).reshape(-1, SLOTS).copy() for p in parts or []]

    def dump(self) -> list[bytes]:
        return [p.tobytes() for p in self.parts]

    @staticmethod
    def _marks(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first place and distance to the second place of each key."""
        words = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        mark = (words[:, 0] % np.uint64(65535)).astype(np.uint64) + np.uint64(1)
        return mark.astype(np.uint16), words[:, 1], mix64(mark) | np.uint64(1)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        mark, place, hop = self._marks(keys)
        found = np.zeros(len(keys), bool)
        for part in self.parts:
            mask = np.uint64(len(part) - 1)
            for at in (place & mask, (place ^ hop) & mask):
                found |= (part[at] == mark[:, None]).any(axis=1)
        return found

    def _put(self, part: np.ndarray, mark: int, at: int) -> bool:
        """Place a fingerprint, moving others to their second place; undone if it fails."""
        mask, moved = len(part) - 1, []
        for kick in range(KICKS):
            for where in (at, (at ^ int(mix64(np.array([mark], np.uint64))[0] | np.uint64(1))) & mask):
                free = np.flatnonzero(part[where] == 0)
                if len(free):
                    part[where, free[0]] = mark
                    return True
            slot = (mark + kick) % SLOTS
            moved.append((where, slot, int(part[where, slot])))
            part[where, slot], mark, at = mark, moved[-1][2], where
        for where, slot, old in reversed(moved):
            part[where, slot] = old
        return False

    def add(self, keys: list[bytes]) -> None:
        if not keys:
            return
        mark, place, _ = self._marks(keys)
        if not self.parts:
            self._open(len(keys))
        for m, p in zip(mark.tolist(), place.tolist()):
            if not self._put(self.parts[-1], m, p & (len(self.parts[-1]) - 1)):
                self._open(SLOTS * len(self.parts[-1]))
                self._put(self.parts[-1], m, p & (len(self.parts[-1]) - 1))

    def _open(self, keys: int) -> None:
        self.parts.append(np.zeros((1 << max(3, int(keys / SLOTS / 0.85)).bit_length(), SLOTS), np.uint16))

    def remove(self, keys: list[bytes]) -> None:
        if not keys:
            return
        for m, p, h in zip(*(x.tolist() for x in self._marks(keys))):
            spots = ((part, at & (len(part) - 1)) for part in self.parts for at in (p, p ^ h))
            for part, at in spots:
                held = np.flatnonzero(part[at] == m)
                if len(held):
                    part[at, held[0]] = 0
                    break
