"""Keyed random draws: reproducible under any partitioning or row order.

A draw is a 64-bit hash of ``(seed, key columns..., label)``. The same seed and
keys give the same value on every executor and on every re-execution, so jobs
that generate data survive lost executors and repartitioning unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def draw(seed: int, keys, label: str) -> Column:
    """A 64-bit signed hash of the seed, the key columns and a field label."""
    return F.xxhash64(F.lit(int(seed)), *_cols(keys), F.lit(label))


def uniform_int(seed: int, keys, label: str, low, high) -> Column:
    """A uniform integer in [low, high], both ends included (columns or ints)."""
    lo = F.lit(low) if isinstance(low, int) else low
    hi = F.lit(high) if isinstance(high, int) else high
    return lo + F.pmod(draw(seed, keys, label), hi - lo + F.lit(1))


def uniform_index(seed: int, keys, label: str, size) -> Column:
    """A uniform integer in [0, size)."""
    n = F.lit(size) if isinstance(size, int) else size
    return F.pmod(draw(seed, keys, label), n)


def uniform_real(seed: int, keys, label: str) -> Column:
    """A uniform double in [0, 1) with 53 random bits."""
    return F.shiftrightunsigned(draw(seed, keys, label), 11).cast("double") / F.lit(float(2 ** 53))


def choice(seed: int, keys, label: str, values: list) -> Column:
    """One of a fixed list of literal values, each with equal chance."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (uniform_index(seed, keys, label, len(values)) + 1).cast("int"))
