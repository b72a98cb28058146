"""Latest-state tables keyed by post id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_COLUMNS = ["id", "partition", "offset", "streaming_timestamp", "total_likes", "total_retweets",
                 "viral_score", "deliveries"]


def latest_post_state(records: DataFrame) -> DataFrame:
    """Per post id: fields of its latest record (timestamp, partition, offset) and its deliveries.

    ``records`` holds distinct positions with ``timestamp`` and the decoded fields
    ``id``, ``streaming_timestamp``, ``total_likes``, ``total_retweets``, ``viral_score``.
    The max of a struct is combinable, so hot ids are reduced before the shuffle.
    """
    latest = F.max(F.struct("timestamp", "partition", "offset", F.col("streaming_timestamp").alias("st"),
                            F.col("total_likes").alias("tl"), F.col("total_retweets").alias("tr"),
                            F.col("viral_score").alias("vs")))
    return (records.where(F.col("id").isNotNull()).groupBy("id")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("deliveries"))
            .select("id", F.col("l.partition").alias("partition"), F.col("l.offset").alias("offset"),
                    F.col("l.st").alias("streaming_timestamp"), F.col("l.tl").alias("total_likes"),
                    F.col("l.tr").alias("total_retweets"), F.col("l.vs").alias("viral_score"), "deliveries"))
