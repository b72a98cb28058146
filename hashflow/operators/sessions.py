"""Sessions: an account's records, split where it was silent for longer than a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hashflow.functions.time import MICROS


def sessions(records: DataFrame, account: str, item: str, gap_seconds: int, time: str = "timestamp") -> DataFrame:
    """(account, first_ts, last_ts, records, items) of each session; ``items`` counts distinct non-null ``item``.

    Records are first summed over cells of time as long as the gap. Two records in one cell
    belong to one session, so only cells have to be put in order: an account has at most one
    row per cell there, however much it posts. The order of arrival does not matter.
    """
    cell = F.floor(F.unix_micros(time) / F.lit(gap_seconds * MICROS)).alias("cell")
    rows = records.select(F.col(account).alias("account"), cell, F.col(time).alias("time"), F.col(item).alias("item"))
    cells = rows.groupBy("account", "cell").agg(F.min("time").alias("first_ts"), F.max("time").alias("last_ts"),
                                                F.count(F.lit(1)).alias("records"))
    in_order = Window.partitionBy("account").orderBy("cell")
    silence = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    starts = cells.withColumn("start", F.when(F.coalesce(silence > gap_seconds * MICROS, F.lit(True)), F.col("cell")))
    placed = starts.withColumn("session", F.max("start").over(in_order))
    spans = placed.groupBy("account", "session").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                                                     F.sum("records").alias("records"))
    items = (rows.where(F.col("item").isNotNull()).select("account", "cell", "item").distinct()
             .join(placed.select("account", "cell", "session"), ["account", "cell"])
             .select("account", "session", "item").distinct()
             .groupBy("account", "session").agg(F.count(F.lit(1)).alias("items")))
    return (spans.join(items, ["account", "session"], "left")
            .select(F.col("account").alias(account), "first_ts", "last_ts", "records",
                    F.coalesce("items", F.lit(0).cast("bigint")).alias("items")))
