"""Hashtag counts and leaderboards over the whole archived topic.

A record's tags are the elements of its payload's ``hashtags`` array; tags are
compared exactly, a repeated tag counts each time, and a JSON null element is
the null tag. Every position (partition, offset) counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions.time import next_tick
from hashflow.operators.counts import console_labels, count_tags, leaderboard, top_tags
from hashflow.operators.decode import explode_tags, topic_tag_occurrences
from hashflow.operators.ticks import count_intervals, counts_at, tick_increments
from hashflow.plans.common import messages, posts
from hashflow.session import stored


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact occurrences of every hashtag (null included)."""
    return count_tags(topic_tag_occurrences(messages(spark, data_dir)))


def ranked_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hashtag counts, most used first, ties by tag, null last."""
    return leaderboard(hashtag_counts(spark, data_dir)).select("hashtag", "count", "rank")


def top_n_tags(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` rows of the ranked leaderboard."""
    return top_tags(hashtag_counts(spark, data_dir), n).select("hashtag", "count", "rank")


def baseline_console_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard as the single-process consumer prints it: '#tag', count, rank."""
    return console_labels(ranked_leaderboard(spark, data_dir))


def leaderboard_truth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag's count in the corpus and on the topic, and why the two differ.

    Occurrences of both sides are added up per post and tag in one aggregation. ``missing`` and
    ``surplus`` are what corpus posts have too few or too many of on the topic, ``foreign`` what
    records of other posts, or of none, hold: topic_count = corpus_count - missing + surplus + foreign.
    """
    corpus = posts(spark, data_dir).select("id", "hashtags")
    sent = topic_tag_occurrences(messages(spark, data_dir), ["id"])
    both = (explode_tags(corpus, keep=["id"]).select("id", "hashtag", F.lit(1).alias("c"), F.lit(0).alias("t"))
            .unionByName(sent.select("id", "hashtag", F.lit(0).alias("c"), F.lit(1).alias("t")))
            .groupBy("id", "hashtag").agg(F.sum("c").alias("c"), F.sum("t").alias("t")))
    known = corpus.select("id").distinct().withColumn("known", F.lit(True))
    c, t, ours = F.col("c"), F.col("t"), F.col("known").isNotNull()

    def total(condition, value):
        return F.sum(F.when(condition, value).otherwise(0)).cast("bigint")

    return (both.join(known, "id", "left").groupBy("hashtag")
            .agg(F.sum("c").alias("corpus_count"), F.sum("t").alias("topic_count"), total(ours & (c > t), c - t).alias("missing"),
                 total(ours & (t > c), t - c).alias("surplus"), total(~ours, t).alias("foreign")))


def leaderboard_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard's history: each tag's count with the time it held, stored as a table."""
    occurrences = topic_tag_occurrences(messages(spark, data_dir), keep=["timestamp"])
    increments = tick_increments(occurrences.withColumn("tick", next_tick("timestamp")))
    return stored(count_intervals(increments), "leaderboard-intervals")


def leaderboard_at(intervals: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ranked leaderboard as it stood at ``moment``, looked up in stored intervals."""
    return leaderboard(counts_at(intervals, F.lit(moment))).select("hashtag", "count", "rank")
