"""What the producer adds to each post before sending it.

Rows are cut into consecutive send batches of a fixed size by their position in
the corpus; ``pos`` restarts at 0 in every batch. All of it is arithmetic on the
row's sequence number, so no shuffle or ordering is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashflow.functions.time import MICROS, iso_time


def assign_batches(df: DataFrame, batch_size: int, seq: str = "seq") -> DataFrame:
    """Add ``batch_no`` and the 0-based position ``pos`` within the batch."""
    zero_based = F.col(seq) - F.lit(1)
    return df.withColumns({
        "batch_no": F.floor(zero_based / F.lit(batch_size)).cast("bigint"),
        "pos": F.pmod(zero_based, F.lit(batch_size)).cast("int"),
    })


def epoch_text(ts: Column) -> Column:
    """Epoch seconds with exactly six decimals, e.g. '1706745600.000000'."""
    us = F.unix_micros(ts)
    return F.concat(F.floor(us / F.lit(MICROS)).cast("string"), F.lit("."),
                    F.lpad(F.pmod(us, F.lit(MICROS)).cast("string"), 6, "0"))


def batch_stamp(batch_no: Column, start_us: int, every_seconds: float) -> Column:
    """The send time of a batch: ``start`` plus ``every_seconds`` per batch number."""
    return F.timestamp_micros(F.lit(start_us) + batch_no * F.lit(int(every_seconds * MICROS)))


def stamp_ingest(df: DataFrame, start_us: int, every_seconds: float = 2.0, batch_no: str = "batch_no",
                 pos: str = "pos") -> DataFrame:
    """Add ``streaming_timestamp`` (one per batch) and ``batch_id`` ('<epoch>-<pos>', one per row)."""
    stamp = batch_stamp(F.col(batch_no), start_us, every_seconds)
    return df.withColumns({
        "streaming_timestamp": iso_time(stamp),
        "batch_id": F.concat(epoch_text(stamp), F.lit("-"), F.col(pos).cast("string")),
    })


def add_engagement(df: DataFrame, pos: str = "pos") -> DataFrame:
    """Add ``total_likes = likes + pos % 100`` and ``total_retweets = retweets + pos % 50``."""
    return df.withColumns({
        "total_likes": (F.col("likes") + F.pmod(F.col(pos), F.lit(100))).cast("int"),
        "total_retweets": (F.col("retweets") + F.pmod(F.col(pos), F.lit(50))).cast("int"),
    })


def add_viral_score(df: DataFrame) -> DataFrame:
    """Add ``viral_score = (total_likes + total_retweets) / 1000``, a double, unrounded."""
    return df.withColumn("viral_score",
                         ((F.col("total_likes") + F.col("total_retweets")) / F.lit(1000)).cast("double"))
