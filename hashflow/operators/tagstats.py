"""Per-tag statistics: reach, engagement, catalogue, co-occurrence and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_pairs(record_tags: DataFrame, tags: str = "tags") -> DataFrame:
    """Unordered pairs of different tags sharing a record, with the records holding both.

    ``tags`` is each record's set of distinct non-null tags, sorted. Pairs are
    built inside each record (bounded by its own few tags) and counted with a
    partial aggregate, so no record's pairs meet another record's.
    """
    sorted_tags = F.array_sort(F.array_distinct(F.filter(F.col(tags), lambda t: t.isNotNull())))
    pairs = F.filter(
        F.flatten(F.transform(sorted_tags, lambda a, i: F.transform(
            F.slice(sorted_tags, i + 2, F.greatest(F.size(sorted_tags) - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))),
        lambda p: p.isNotNull())
    return (record_tags.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("posts")))
