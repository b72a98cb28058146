"""Seeded, partition-independent random draws.

Every draw is a 64-bit hash of (seed, row key, purpose), so a row's values
depend only on its seed and key, never on partitioning, task order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def draw_hash(seed: int, key: Column | str, purpose: str, *more: Column) -> Column:
    """A 64-bit hash standing in for one random draw."""
    return F.xxhash64(F.lit(seed), _col(key), F.lit(purpose), *more)


def draw_int(seed: int, key: Column | str, purpose: str, lo: int, hi: int) -> Column:
    """An integer in ``lo..hi`` inclusive, about uniform."""
    return (F.pmod(draw_hash(seed, key, purpose), F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def draw_time(seed: int, key: Column | str, purpose: str, start_us: int, end_us: int) -> Column:
    """A timestamp in ``[start, end)`` given as epoch microseconds, about uniform."""
    return F.timestamp_micros(F.pmod(draw_hash(seed, key, purpose), F.lit(end_us - start_us)) + F.lit(start_us))


def draw_word(seed: int, key: Column | str, purpose: str, words: list[str], *more: Column) -> Column:
    """One word of ``words``, each about equally likely."""
    idx = F.pmod(draw_hash(seed, key, purpose, *more), F.lit(len(words))) + F.lit(1)
    return F.element_at(F.array(*[F.lit(w) for w in words]), idx.cast("int"))


def sample_tags(seed: int, key: Column | str, pool: Column, lo: int = 1, hi: int = 4) -> Column:
    """``k`` distinct elements of the array ``pool``, ``k`` uniform in ``lo..hi``.

    The pool is ordered by a per-row hash of each tag and the first ``k`` kept,
    which is sampling without replacement.
    """
    k = draw_int(seed, key, "tag-count", lo, hi)
    keyed = F.transform(pool, lambda t: F.struct(draw_hash(seed, key, "tag-order", t).alias("h"), t.alias("t")))
    shuffled = F.transform(F.array_sort(keyed), lambda s: s["t"])
    return F.slice(shuffled, F.lit(1), k)
