"""Latest delivered state of every post, kept by Structured Streaming state.

The state store holds one row per post id (its latest record and delivery
count); each micro-batch emits only the ids it changed, written to that epoch's
folder. The table is the newest row per id across epochs. Replaying an epoch
rewrites the same folder with the same rows, so the table does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hashflow.operators.state import STATE_COLUMNS, latest_post_state
from hashflow.session import state_partitions
from hashflow.streaming.leaderboard import distinct_positions
from hashflow.streaming.windows import ChangeWriter

STATE_SCHEMA = ("id string, partition int, offset bigint, streaming_timestamp string, total_likes int, "
                "total_retweets int, viral_score double, deliveries bigint, epoch_id bigint")


def post_state_changes(records: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Streaming per-id state: latest record fields and deliveries (update mode)."""
    fields = ["id", "streaming_timestamp", "total_likes", "total_retweets", "viral_score"]
    recs = distinct_positions(records, fields, dedupe_within)
    return latest_post_state(recs)


def start_post_state(records: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                     every: str = "5 seconds") -> StreamingQuery:
    writer = (post_state_changes(records).writeStream.outputMode("update")
              .foreachBatch(ChangeWriter(path)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    with state_partitions(records.sparkSession):
        return writer.start()


def read_post_state(spark: SparkSession, path: str) -> DataFrame:
    """The state table: the newest row per post id across epochs."""
    changes = spark.read.schema(STATE_SCHEMA).parquet(path)
    newest = F.max_by(F.struct(*STATE_COLUMNS[1:]), F.col("epoch_id"))
    return changes.groupBy("id").agg(newest.alias("s")).select("id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[1:]])
