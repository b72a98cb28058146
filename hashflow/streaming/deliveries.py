"""Alerts for posts that were sent but did not reach the topic in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashflow.operators.decode import parse_fields

ALERT_SCHEMA = "entry_no bigint, post_id string, sent_at timestamp"


def late_deliveries(entries: DataFrame, records: DataFrame, within: str = "10 minutes", delay: str = "10 minutes") -> DataFrame:
    """Entries of the send queue without a record of their post within ``within`` of sending.

    ``entries`` (entry_no, post_id, sent_at) and topic ``records`` are streams, read up to
    ``delay`` out of order. An entry is reported once, when both streams are past the moment
    at which it could still be delivered in time; entries and records older than that leave
    the state. Entries that were never sent (no ``sent_at``) are not watched.
    """
    # Watermarks come before any filter, so that rows without a post still move time on.
    sent = entries.withWatermark("sent_at", delay).where("sent_at is not null")
    seen = parse_fields(records.withWatermark("timestamp", delay), ["id"], ["timestamp"]).where("id is not null")
    span = F.expr(f"interval {within}")
    in_time = ((F.col("post_id") == F.col("id")) & (F.col("timestamp") >= F.col("sent_at") - span)
               & (F.col("timestamp") <= F.col("sent_at") + span))
    return sent.join(seen, in_time, "left_outer").where("id is null").select("entry_no", "post_id", "sent_at")


def start_delivery_alerts(entries: DataFrame, records: DataFrame, path: str, checkpoint: str, within: str = "10 minutes",
                          delay: str = "10 minutes", available_now: bool = False, every: str = "5 seconds") -> StreamingQuery:
    """Append each alert of :func:`late_deliveries` once to Parquet files under ``path``, across restarts too."""
    writer = (late_deliveries(entries, records, within, delay).writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_delivery_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts raised so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(path)
