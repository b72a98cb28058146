"""Record-level checks of the archived topic: copies, order, gaps and positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block when computing running maxima along a partition. A block is
# the unit one task sorts, so a hot topic partition is split across many tasks.
OFFSET_BLOCK = 1 << 20


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset) with the number of archived copies."""
    return (records.groupBy("partition", "offset", "timestamp", "topic", "value")
            .agg(F.count(F.lit(1)).alias("copies")))


def prior_max(df: DataFrame, group: str, order: str, value: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``_prior``: the greatest ``value`` among rows of the same ``group`` with a
    smaller ``order``, null for the first row.

    Rows are cut into blocks of ``order``; a small table of per-block maxima gives
    the running maximum of earlier blocks, and a window inside each block gives
    the rest. No task holds more than one block, however hot the group.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    per_block = blocked.groupBy(group, "_blk").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select(group, "_blk", F.max("_bmax").over(earlier).alias("_before"))
    inside = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.join(per_block, [group, "_blk"])
            .withColumn("_prior", F.greatest(F.col("_before"), F.max(value).over(inside)))
            .drop("_blk", "_before"))


def late_records(positions: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records older than some record earlier in their partition, with the gap in µs."""
    withp = prior_max(positions, "partition", "offset", "timestamp", block)
    return (withp.where(F.col("_prior") > F.col("timestamp"))
            .select("partition", "offset", "timestamp",
                    (F.unix_micros("_prior") - F.unix_micros("timestamp")).alias("behind_us")))


def partition_summary(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per partition: positions, rows, offset range, gaps, time range and late records."""
    positions = records.select("partition", "offset", "timestamp").distinct()
    rows = records.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    late = late_records(positions, block).groupBy("partition").agg(F.count(F.lit(1)).alias("late"))
    stats = positions.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"), F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    return (stats.join(rows, "partition").join(late, "partition", "left")
            .select("partition", "records", "rows", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("gaps"),
                    "first_ts", "last_ts", F.coalesce("late", F.lit(0)).cast("bigint").alias("late")))
