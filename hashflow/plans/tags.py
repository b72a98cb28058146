"""Tag statistics over the archived topic: per tick, per run, per user, per pair.

Every job counts each topic position (partition, offset) once and takes a
record's tags from its payload's ``hashtags`` array, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.functions.tags import fold_tag
from hashflow.functions.time import next_tick
from hashflow.operators.counts import count_tags, leaderboard
from hashflow.operators.decode import RECORD_KEY, explode_tags, parse_fields, tag_records, topic_tag_occurrences
from hashflow.operators.ranking import rank_by_count, top_per_group
from hashflow.operators.tagstats import tag_pairs
from hashflow.operators.ticks import cumulative_history, tick_increments
from hashflow.plans.common import messages, table
from hashflow.session import materialize


def _occurrences(spark, data_dir, fields=(), keep=()):
    return topic_tag_occurrences(messages(spark, data_dir), fields, keep)


def _tick_occurrences(spark, data_dir):
    occ = _occurrences(spark, data_dir, keep=["timestamp"])
    return occ.withColumn("tick", next_tick("timestamp"))


def explode_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tag occurrence: (partition, offset, tag_pos, hashtag)."""
    return _occurrences(spark, data_dir).select("partition", "offset", "tag_pos", "hashtag")


def select_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record projected to its tag array (null when it has none)."""
    return tag_records(messages(spark, data_dir)).select("partition", "offset", "hashtags")


def tagged_post_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records carrying at least one tag (a null element counts), with the payload id."""
    recs = tag_records(messages(spark, data_dir), ["id"])
    return recs.where(F.size("hashtags") > 0).select("partition", "offset", "id", "hashtags")


def tag_increments_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """New occurrences per 5-second tick and tag."""
    occ = _tick_occurrences(spark, data_dir)
    return tick_increments(occ).select("tick", "hashtag", "count")


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leaderboard at every tick that had input: cumulative counts, ranked per tick."""
    occ = _tick_occurrences(spark, data_dir)
    increments = materialize(tick_increments(occ))
    history = cumulative_history(increments)
    return rank_by_count(history, "hashtag", by=["tick"]).select("tick", "hashtag", "count", "rank")


def top_tags_per_tick(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most used non-null tags within each tick."""
    occ = _tick_occurrences(spark, data_dir)
    counts = tick_increments(occ.where(F.col("hashtag").isNotNull()))
    top = top_per_group(counts, ["tick"], [F.desc("count"), F.asc("hashtag")], n)
    return top.select("tick", F.col("rank").cast("int").alias("rank"), "hashtag", "count")


def tag_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per producer run over the partitions each run wrote, ranked within the run."""
    runs = table(spark, data_dir, "producer_runs").select(
        "run_id", F.explode(F.sequence("first_partition",
                                       F.col("first_partition") + F.col("partition_count") - 1)).alias("partition"))
    occ = _occurrences(spark, data_dir).join(runs, "partition")
    counts = count_tags(occ, by=["run_id"])
    return leaderboard(counts, by=["run_id"]).select("run_id", "hashtag", "count", "rank")


def group_offset_resume_counts(spark: SparkSession, data_dir: str, group_id: str = "tally-consumers") -> DataFrame:
    """Leaderboard of what a restarted consumer group would read from its last commits."""
    commits = (table(spark, data_dir, "group_offsets").where(F.col("group_id") == group_id)
               .groupBy("partition")
               .agg(F.max(F.struct("committed_at", "committed_offset")).alias("last"))
               .select("partition", F.col("last.committed_offset").alias("committed_offset")))
    unread = messages(spark, data_dir).join(commits, "partition").where(F.col("offset") >= F.col("committed_offset"))
    return leaderboard(count_tags(topic_tag_occurrences(unread))).select("hashtag", "count", "rank")


def exactly_once_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard where each post id counts once: its first arrival by time, partition, offset."""
    recs = parse_fields(messages(spark, data_dir), ["id", "hashtags"], ["timestamp", *RECORD_KEY]).where("id is not null")
    first = recs.groupBy("id").agg(F.min_by("hashtags", F.struct("timestamp", *RECORD_KEY)).alias("hashtags"))
    return leaderboard(count_tags(explode_tags(first, keep=["id"]))).select("hashtag", "count", "rank")


def case_folded_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts where case, width forms and surrounding blanks do not matter.

    Exact tags are counted first; only the distinct tags go through the folding
    function, and their counts are re-added under the folded tag.
    """
    exact = count_tags(_occurrences(spark, data_dir).where(F.col("hashtag").isNotNull()))
    folded = (exact.select(fold_tag("hashtag").alias("tag"), "count").where(F.col("tag").isNotNull())
              .groupBy("tag").agg(F.sum("count").alias("count")))
    return rank_by_count(folded, "tag").select("tag", "count", "rank")


def _pool(spark, data_dir):
    return table(spark, data_dir, "tag_pool").select(F.col("tag").alias("hashtag")).where("hashtag is not null").distinct()


def off_pool_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags outside the pool (exact comparison) with their count and share of all tags."""
    counts = materialize(count_tags(_occurrences(spark, data_dir).where(F.col("hashtag").isNotNull())))
    total = counts.agg(F.sum("count")).scalar()
    return (counts.join(_pool(spark, data_dir), "hashtag", "left_anti")
            .select("hashtag", "count", (F.col("count") / total).cast("double").alias("share")))


def tag_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null tag: occurrences, distinct posts, first and last seen, pool membership."""
    occ = _occurrences(spark, data_dir, ["id"], ["timestamp"])
    stats = (occ.where(F.col("hashtag").isNotNull()).groupBy("hashtag")
             .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("id").alias("posts"),
                  F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    pool = _pool(spark, data_dir).withColumn("in_pool", F.lit(True))
    return (stats.join(pool, "hashtag", "left")
            .select("hashtag", "occurrences", "posts", "first_seen", "last_seen",
                    F.coalesce("in_pool", F.lit(False)).alias("in_pool")))


def tag_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null users per tag (null tag included; 0 when no record has a user)."""
    occ = _occurrences(spark, data_dir, ["username"])
    return occ.groupBy("hashtag").agg(F.count_distinct("username").alias("users"))


def engagement_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-null tag: occurrences, total and mean likes, mean viral score."""
    occ = _occurrences(spark, data_dir, ["likes", "viral_score"])
    return (occ.where(F.col("hashtag").isNotNull()).groupBy("hashtag")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum("likes").cast("bigint").alias("sum_likes"),
                 F.avg("likes").alias("avg_likes"), F.avg("viral_score").alias("avg_viral")))


def user_top_tags(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each user's ``n`` most used non-null tags, ties by tag."""
    occ = _occurrences(spark, data_dir, ["username"])
    counts = (occ.where(F.col("username").isNotNull() & F.col("hashtag").isNotNull())
              .groupBy("username", "hashtag").agg(F.count(F.lit(1)).alias("count")))
    top = top_per_group(counts, ["username"], [F.desc("count"), F.asc("hashtag")], n)
    return top.select("username", F.col("rank").cast("int").alias("rank"), "hashtag", "count")


def _record_tag_sets(spark, data_dir):
    recs = tag_records(messages(spark, data_dir))
    tags = F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull())))
    return recs.select(*RECORD_KEY, tags.alias("tags")).where(F.size("tags") > 0)


def tag_cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records holding each unordered pair of different tags (tag_a < tag_b)."""
    return tag_pairs(_record_tag_sets(spark, data_dir)).select("tag_a", "tag_b", "posts")


def approx_top_tags(spark: SparkSession, data_dir: str, n: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``n`` most used tags from a frequent-items sketch of bounded size.

    The sketch tracks ``tracked`` items; its count error stays below about
    3.5 / tracked of all occurrences, whatever the vocabulary size.
    """
    occ = _occurrences(spark, data_dir).where(F.col("hashtag").isNotNull())
    top = occ.agg(F.expr(f"approx_top_k(hashtag, {n}, {tracked})").alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("hashtag"), F.col("t.count").cast("bigint").alias("count"))
    w = Window.orderBy(F.desc("count"), F.asc("hashtag"))
    return items.select("hashtag", "count", F.row_number().over(w).cast("int").alias("rank"))


def approx_tag_user_reach(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per tag from mergeable HLL sketches (about 0.8% error)."""
    occ = _occurrences(spark, data_dir, ["username"])
    return (occ.where(F.col("hashtag").isNotNull() & F.col("username").isNotNull())
            .groupBy("hashtag").agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_k)).cast("double").alias("users")))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of viral score per tag (rank error n / accuracy)."""
    occ = _occurrences(spark, data_dir, ["viral_score"])
    q = F.percentile_approx("viral_score", [0.5, 0.9], accuracy)
    return (occ.where(F.col("hashtag").isNotNull() & F.col("viral_score").isNotNull())
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("hashtag", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def frequent_tag_sets(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tag sets held by at least ``min_share`` of the tagged records, any size."""
    from hashflow.operators.itemsets import frequent_sets
    return frequent_sets(_record_tag_sets(spark, data_dir), min_share).select("tags", "size", "support")


def tag_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of tags linked by sharing a record; component = smallest tag, with its size."""
    from hashflow.operators.components import connected_components
    sets = _record_tag_sets(spark, data_dir)
    nodes = sets.select(F.explode("tags").alias("node")).distinct()
    edges = tag_pairs(sets).select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("hashtag"), "component", "size")
