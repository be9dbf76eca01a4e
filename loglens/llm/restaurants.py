"""Chinese restaurants of a hierarchical Pitman-Yor model, seated by Gibbs sampling.

A cell is a letter after a context. The contexts of one length are restaurants, their cells dishes,
and every table of a cell is one customer of the same letter in the context without its earliest
byte. Thus contexts with a common ending share a parent.
"""

from __future__ import annotations

import numpy as np

DISCOUNT, STRENGTH = 0.5, 1.0
#: Rounds before the first sample, samples, rounds between two of them, and customers of each cell that move in a round.
BURN_IN, SAMPLES, APART, MOVES = 4, 4, 2, 4


class Restaurants:
    """All restaurants of one context length; ``cell`` and ``size`` describe the tables.

    ``elsewhere`` has the tables that each restaurant has besides these.
    """

    def __init__(self, room: np.ndarray, rng: np.random.Generator, elsewhere: np.ndarray | int = 0) -> None:
        self.room, self.rooms, self.rng = room, int(room.max(initial=-1)) + 1, rng
        self.cell, self.size, self.elsewhere = np.empty(0, np.int64), np.empty(0, np.int64), elsewhere

    def customers(self) -> np.ndarray:
        return np.bincount(self.cell, self.size, len(self.room)).astype(np.int64)

    def tables(self) -> np.ndarray:
        return np.bincount(self.cell, minlength=len(self.room))

    def _opening(self, parent: np.ndarray) -> np.ndarray:
        """Weight of a new table in each cell."""
        return (STRENGTH + DISCOUNT * (np.bincount(self.room, self.tables(), self.rooms) + self.elsewhere))[self.room] * parent

    def predict(self, parent: np.ndarray) -> np.ndarray:
        """Probability of each cell's letter after its context."""
        c, total = self.customers(), np.bincount(self.room, self.customers(), self.rooms)[self.room]
        return (c - DISCOUNT * self.tables() + self._opening(parent)) / (STRENGTH + total)

    def _draw(self, cell: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """One entry of each cell, drawn by weight."""
        order = np.argsort(cell, kind="stable")
        first = np.flatnonzero(np.diff(cell[order], prepend=-1))
        stop, total = np.append(first[1:], len(order)), np.append(0, np.cumsum(weight[order]))
        drawn = total[first] + self.rng.random(len(first)) * (total[stop] - total[first])
        return order[np.clip(np.searchsorted(total, drawn, side="right") - 1, first, stop - 1)]

    def _open(self, cell: np.ndarray) -> None:
        self.cell, self.size = np.append(self.cell, cell), np.append(self.size, np.ones(len(cell), np.int64))

    def _leave(self, wanted: np.ndarray) -> None:
        """One customer leaves each cell that is ``wanted``."""
        at = np.flatnonzero(wanted[self.cell])
        self.size[at[self._draw(self.cell[at], self.size[at])]] -= 1
        kept = self.size > 0
        self.cell, self.size = self.cell[kept], self.size[kept]

    def _enter(self, wanted: np.ndarray, opening: np.ndarray) -> None:
        """One customer enters each cell that is ``wanted``: at a table by its size, or at a new one."""
        at, new = np.flatnonzero(wanted[self.cell]), np.flatnonzero(wanted)
        taken = self._draw(np.append(self.cell[at], new), np.append(self.size[at] - DISCOUNT, opening[new]))
        self.size[at[taken[taken < len(at)]]] += 1
        self._open(new[taken[taken >= len(at)] - len(at)])

    def fill(self, goal: np.ndarray, parent: np.ndarray) -> None:
        """Let customers leave or enter until each cell has as many as ``goal`` says.

        They enter in waves that at most double a cell: some open tables, as many as can be expected,
        the others join tables in proportion to their sizes.
        """
        while (much := self.customers() > goal).any():
            self._leave(much)
        while (few := (here := self.customers()) < goal).any():
            self._open(np.flatnonzero(few & (here == 0)))
            opening, here = self._opening(parent), np.maximum(here, 1)
            wave = np.where(few, np.minimum(here, goal - here), 0)
            fresh = np.minimum(self.rng.poisson(wave * opening / (1.5 * here + opening)), wave)
            share = (wave - fresh)[self.cell] * self.size // here[self.cell]
            self.size += share
            rest = wave - fresh - np.bincount(self.cell, share, len(goal)).astype(np.int64)
            first = np.flatnonzero(np.diff(self.cell[order := np.argsort(self.cell, kind="stable")], prepend=-1))
            self.size[order[first]] += rest[self.cell[order[first]]]
            self._open(np.repeat(np.arange(len(goal)), fresh))

    def move(self, parent: np.ndarray) -> None:
        """One customer of every cell gets up and is seated anew; one alone in its cell has no choice."""
        several = self.customers() > 1
        if several.any():
            self._leave(several)
            self._enter(several, self._opening(parent))


def sample(keys: np.ndarray, counts: np.ndarray, widths: list[int], base: np.ndarray,
           seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(probability, tables) of each key: a context of bytes with its letter as the lowest one.

    ``widths`` has the bytes of a key that count on each level, the longest first; ``base`` is each key's
    probability above the last level. Probabilities are averages over all samples. ``tables``, also
    averaged, are those of the last level, each stated with one of the keys that share its cell.
    """
    rng, levels, at, lines = np.random.default_rng(seed), [], np.arange(len(keys)), []
    for width in widths:
        cells, first, up = np.unique(keys & ((1 << 8 * width) - 1), return_index=True, return_inverse=True)
        _, room = np.unique(cells >> 8, return_inverse=True)
        levels.append(Restaurants(room, rng))
        lines.append((first, up))
    parents = [up[first] for (first, _), (_, up) in zip(lines, lines[1:])]  # of each cell, its cell one level up
    base = base[lines[-1][0]]

    def above() -> list[np.ndarray]:
        """What the parents predict for the cells of each level, and last what the first level itself predicts."""
        out = [base]
        for level, up in zip(reversed(levels), [*reversed(parents), None]):
            own = level.predict(out[-1])
            out.append(own if up is None else own[up])
        return out

    goal = np.bincount(lines[0][1], counts, len(levels[0].room)).astype(np.int64)
    total, tables = np.zeros(len(levels[0].room)), np.zeros(len(levels[-1].room))
    for turn in range(BURN_IN + APART * SAMPLES):
        want = goal
        for level, parent, up in zip(levels, reversed(above()[:-1]), [*parents, None]):
            level.fill(want, parent)
            for _ in range(MOVES):
                level.move(parent)
            if up is not None:
                want = np.bincount(up, level.tables(), len(levels[levels.index(level) + 1].room)).astype(np.int64)
        if turn >= BURN_IN and (turn - BURN_IN) % APART == APART - 1:
            total += above()[-1] / SAMPLES
            tables += levels[-1].tables() / SAMPLES
    sent = np.zeros(len(keys))
    sent[lines[-1][0]] = tables
    return total[lines[0][1]], sent
