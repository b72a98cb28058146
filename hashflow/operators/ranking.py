"""Ranking without funnelling an unbounded number of rows through one task.

A leaderboard ranks keys by score descending, then key ascending (null last).
The table to rank is first written to the checkpoint folder and counted. Up to
``SMALL_RANKING_ROWS`` rows it is ranked by one window sort per group. Larger
tables are sorted by a range-partitioned shuffle: each partition holds one range
of the order, rows are numbered inside their partition, and a small table of
per-partition sizes (one row per partition) turns those numbers into global
positions. No task holds more than one range, however skewed the scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.session import materialize

# Largest table ranked by a single window sort; larger ones use the range sort.
SMALL_RANKING_ROWS = 1_000_000


def _order(key: str, scores: Sequence[str]) -> list:
    return [F.desc(s) for s in scores] + [F.asc_nulls_last(key)]


def rank_small(df: DataFrame, key: str, count: str | Sequence[str] = "count", by: Sequence[str] = (),
               rank: str = "rank") -> DataFrame:
    """Rank with one window sort per ``by`` group; for tables checked to be small."""
    scores = [count] if isinstance(count, str) else list(count)
    w = Window.partitionBy(*by).orderBy(*_order(key, scores))
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def sorted_positions(df: DataFrame, order: list, position: str = "_pos", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of every row under ``order`` (a total order).

    The range-sorted table is checkpointed before rows are numbered, so the
    numbering is fixed even if a task is re-run.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn("_part", F.spark_partition_id())
                         .withColumn("_mono", F.monotonically_increasing_id()))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn(position, F.col("_start") + local)
            .drop("_part", "_mono", "_start"))


def rank_by_count(df: DataFrame, key: str, count: str | Sequence[str] = "count", by: Sequence[str] = (),
                  rank: str = "rank", rows: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based, no gaps or ties): scores descending (several score
    columns compare in order), then ``key`` ascending with nulls last, within
    each ``by`` group.

    ``rows`` is the table's size when the caller already knows it (and has
    materialized ``df``); otherwise the table is checkpointed and counted here.
    """
    by = list(by)
    scores = [count] if isinstance(count, str) else list(count)
    if rows is None:
        df = materialize(df)
        rows = df.count()
    if rows <= SMALL_RANKING_ROWS:
        return rank_small(df, key, scores, by, rank)
    order = [F.asc(b) for b in by] + _order(key, scores)
    placed = sorted_positions(df, order)
    if not by:
        return placed.withColumn(rank, (F.col("_pos") + 1).cast("int")).drop("_pos")
    starts = placed.groupBy(*by).agg(F.min("_pos").alias("_first"))
    return (placed.join(starts, by)
            .withColumn(rank, (F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_pos", "_first"))


def top_per_group(df: DataFrame, by: Sequence[str], order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered from 1.

    Spark plans this as a per-group limit applied before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def top_n(df: DataFrame, order: list, n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows overall, numbered from 1 (a distributed top-k, then n rows)."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
