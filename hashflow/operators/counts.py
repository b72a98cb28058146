"""Tag counts and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashflow.functions.text import tag_label
from hashflow.operators.ranking import rank_by_count, top_n


def count_tags(occurrences: DataFrame, tag: str = "hashtag", by: list[str] | None = None) -> DataFrame:
    """Exact occurrences per tag (null tag included); partial counts are combined map-side."""
    by = by or []
    return occurrences.groupBy(*by, tag).agg(F.count(F.lit(1)).alias("count"))


def leaderboard(counts: DataFrame, tag: str = "hashtag", by: list[str] | None = None) -> DataFrame:
    """Counts ranked: most used first, ties by tag code point, the null tag last."""
    return rank_by_count(counts, tag, "count", by or [])


def top_tags(counts: DataFrame, n: int, tag: str = "hashtag") -> DataFrame:
    """The first ``n`` rows of the leaderboard."""
    return top_n(counts, [F.desc("count"), F.asc_nulls_last(tag)], n)


def console_labels(ranked: DataFrame, tag: str = "hashtag") -> DataFrame:
    """Leaderboard rows as printed: '#tag', count and rank."""
    return ranked.select(tag_label(tag).alias("label"), "count", "rank")


# First-seen keys pack (number, position) into one 64-bit value when both fit, so
# the minimum runs as a hash aggregate; other rows keep an exact struct minimum.
_POS_BITS = 23
_NUMBER_LIMIT = 1 << (63 - _POS_BITS)


def usage_summary(occurrences: DataFrame, order: str, tag: str = "hashtag") -> DataFrame:
    """The generator's usage table: '#tag' and count, most common first, ties going
    to the tag seen first by (``order``, ``tag_pos``); rows without an ``order``
    value come after all others."""
    n, pos = F.col(order), F.col("tag_pos")
    packable = n.isNotNull() & (n >= 0) & (n < _NUMBER_LIMIT) & (pos < (1 << _POS_BITS))
    packed = F.when(packable, n.cast("bigint") * F.lit(1 << _POS_BITS) + pos)
    rest = F.when(~packable, F.struct(n.isNull().alias("missing"), n.alias("n"), pos.alias("pos")))
    counts = occurrences.groupBy(tag).agg(F.count(F.lit(1)).alias("count"), F.min(packed).alias("_packed"),
                                          F.min(rest).alias("_rest"))
    unpacked = F.struct(F.lit(False).alias("missing"),
                        F.floor(F.col("_packed") / F.lit(1 << _POS_BITS)).cast(occurrences.schema[order].dataType).alias("n"),
                        F.pmod(F.col("_packed"), F.lit(1 << _POS_BITS)).cast("int").alias("pos"))
    first = F.least(F.when(F.col("_packed").isNotNull(), unpacked), F.col("_rest"))
    ranked = rank_by_count(counts.withColumn("_first", first).drop("_packed", "_rest"), "_first")
    return ranked.select(tag_label(tag).alias("label"), "count", "rank")
