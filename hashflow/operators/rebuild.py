"""Rebuilding a topic from its archive with every post once, and finding places in the new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hashflow.operators.records import OFFSET_BLOCK


def prior_count(df: DataFrame, group: str, order: str, name: str, counted: Column | None = None, block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``name``: how many ``counted`` rows (default: all) of the same ``group`` come before a row in ``order``.

    Two rows may share a place in the order only if neither is counted. Blocks of the order are
    counted first, so no task holds more than one block, however hot the group.
    """
    one = F.lit(1) if counted is None else counted.cast("int")
    blocked = df.withColumn("_one", one).withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    earlier = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy(group, "_blk").agg(F.sum("_one").alias("_n")).select(
        group, "_blk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.join(starts, [group, "_blk"])
            .withColumn(name, F.col("_start") + F.coalesce(F.sum("_one").over(inside), F.lit(0)))
            .drop("_one", "_blk", "_start"))


def first_deliveries(records: DataFrame) -> DataFrame:
    """The position of the first record of every post ``id``: earliest timestamp, then partition, then offset.

    ``records`` has id, topic, partition, offset and timestamp; copies of a position do no harm,
    and records without an id are left out.
    """
    place = F.struct("timestamp", "partition", "offset", "topic")
    return records.where("id is not null").groupBy("id").agg(F.min(place).alias("_p")).select("_p.*")


def translate_offsets(commits: DataFrame, kept: DataFrame) -> DataFrame:
    """Add ``new_offset`` to commits (topic, partition, committed_offset): how many ``kept`` records lie before each.

    That is the place in the rebuilt topic from which a group reads exactly what it had not read.
    """
    log = F.struct("topic", "partition").alias("_log")
    # A record goes after a commit of its own offset: the commit names the next record to read.
    line = commits.select("*", log, (F.col("committed_offset") * 2).alias("_at"), F.lit(False).alias("_kept")).unionByName(
        kept.select(log, (F.col("offset") * 2 + 1).alias("_at"), F.lit(True).alias("_kept")), allowMissingColumns=True)
    return prior_count(line, "_log", "_at", "new_offset", F.col("_kept")).where("not _kept").drop("_log", "_at", "_kept")
