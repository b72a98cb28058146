"""Frequent tag sets, found with Spark ML's parallel FP-growth."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(record_sets: DataFrame, min_share: float = 0.01, tags: str = "tags") -> DataFrame:
    """Tag sets held by at least ``min_share`` of the records: (tags, size, support).

    ``record_sets`` has one row per record with its non-empty array of distinct tags.
    The tags of a set are sorted.
    """
    found = FPGrowth(itemsCol=tags, minSupport=min_share).fit(record_sets.select(tags)).freqItemsets
    return found.select(F.array_sort("items").alias("tags"), F.size("items").alias("size"), F.col("freq").alias("support"))
