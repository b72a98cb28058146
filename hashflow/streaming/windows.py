"""Streaming tag counts per event-time window, with a watermark for late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashflow.operators.decode import RECORD_KEY, explode_tags, parse_fields


def windowed_tag_counts(records: DataFrame, window: str = "1 minute", watermark: str = "10 minutes") -> DataFrame:
    """Occurrences per (window of record time, tag); records later than the watermark are dropped.

    State for a window is evicted once the watermark passes its end.
    """
    recs = (parse_fields(records, ["hashtags"], RECORD_KEY + ["timestamp"])
            .withWatermark("timestamp", watermark)
            .dropDuplicatesWithinWatermark(RECORD_KEY))
    occ = explode_tags(recs, keep=RECORD_KEY + ["timestamp"])
    return (occ.groupBy(F.window("timestamp", window).alias("w"), "hashtag")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "hashtag", "count"))


class ChangeWriter:
    """``foreachBatch`` sink writing each epoch's updated rows to ``epoch_id=N`` (replays overwrite)."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, changes: DataFrame, epoch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.path}/epoch_id={epoch_id}")


def start_windowed_counts(records: DataFrame, path: str, checkpoint: str, window: str = "1 minute",
                          watermark: str = "10 minutes", available_now: bool = False,
                          every: str = "5 seconds") -> StreamingQuery:
    """Run windowed counts in update mode, logging each epoch's changed windows."""
    writer = (windowed_tag_counts(records, window, watermark).writeStream.outputMode("update")
              .foreachBatch(ChangeWriter(path)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_latest_windows(spark: SparkSession, path: str) -> DataFrame:
    """The latest count of every (window, tag) across the logged epochs."""
    changes = spark.read.schema(
        "window_start timestamp, window_end timestamp, hashtag string, count bigint, epoch_id bigint").parquet(path)
    latest = F.max_by(F.col("count"), F.col("epoch_id"))
    return (changes.groupBy("window_start", "window_end", "hashtag").agg(latest.alias("count")))
