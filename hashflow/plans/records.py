"""Jobs over the archived topic records: decoding, quarantine, validation, order,
delivery state, consumer lag and the top posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashflow.functions.ids import batch_position
from hashflow.functions.time import MICROS, next_tick, tick_floor
from hashflow.operators.decode import RECORD_KEY, decode_posts, distinct_records, parse_fields, text_only
from hashflow.operators.quality import broken_rules, is_json_object, post_rule_checks, quarantine
from hashflow.operators.ranking import rank_by_count, top_n
from hashflow.operators.rebuild import first_deliveries, prior_count, translate_offsets
from hashflow.operators.records import dedupe_records, late_records, prior_max
from hashflow.operators.records import partition_summary as summarize_partitions
from hashflow.operators.sessions import sessions
from hashflow.plans.common import messages, table
from hashflow.schema import TOPIC_POST_COLUMNS
from hashflow.session import job_folder, materialize, stored
from hashflow.sources.archive import write_record_table
from hashflow.sources.tables import read_tag_pool
from hashflow.sources.topic import write_topic_in_order


def decode_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic position decoded to the twelve post fields plus a corrupt flag."""
    decoded = decode_posts(messages(spark, data_dir))
    return decoded.distinct().select(*RECORD_KEY, *TOPIC_POST_COLUMNS, "corrupt")


def quarantine_corrupt_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be decoded cleanly, with the first failing reason and the payload,
    as written to the quarantine table (the clean records flow on unchanged)."""
    path = job_folder(spark, "quarantine")
    quarantine(messages(spark, data_dir), path)
    return spark.read.parquet(path).select("partition", "offset", "timestamp", "reason", "payload")


def validate_post_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded JSON-object record and post rule it breaks."""
    pool = read_tag_pool(spark, data_dir)
    fields = ["id", "hashtags", "likes", "retweets", "created_at"]
    decoded = decode_posts(messages(spark, data_dir), keep=RECORD_KEY + ["value"])
    recs = (decoded.where(is_json_object("value")).select(*RECORD_KEY, *fields).distinct())
    checks = post_rule_checks(pool, F.col("id"), F.col("hashtags"), F.col("likes"), F.col("retweets"),
                              F.col("created_at"))
    return broken_rules(recs, RECORD_KEY, checks)


def dedupe_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic position with the number of archived copies, stored as a
    table keyed by (partition, offset)."""
    path = job_folder(spark, "records")
    write_record_table(dedupe_records(messages(spark, data_dir)), path)
    return spark.read.parquet(path).select("partition", "offset", "timestamp", "topic", "value", "copies")


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose timestamp is older than a record earlier in their partition."""
    positions = messages(spark, data_dir).select("partition", "offset", "timestamp").distinct()
    return late_records(positions)


def partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records, rows, offset range, gaps, time range and late records."""
    return summarize_partitions(messages(spark, data_dir))


def tick_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's 5-second tick and the strictly later next tick."""
    positions = messages(spark, data_dir).select("partition", "offset", "timestamp").distinct()
    return positions.select("partition", "offset", "timestamp", tick_floor("timestamp").alias("tick_start"),
                            next_tick("timestamp").alias("next_tick"))


# Engagement fields read as 64-bit integers so any integer payload value can be checked.
_AUDIT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("likes", T.LongType()),
    T.StructField("retweets", T.LongType()), T.StructField("total_likes", T.LongType()),
    T.StructField("total_retweets", T.LongType()), T.StructField("viral_score", T.DoubleType()),
    T.StructField("batch_id", T.StringType()),
])


def engagement_audit(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Records whose totals or viral score disagree with likes, retweets and batch position."""
    recs = parse_fields(messages(spark, data_dir), _AUDIT_SCHEMA.names, RECORD_KEY, schema=_AUDIT_SCHEMA).distinct()
    pos = batch_position("batch_id").try_cast("decimal(38,0)")
    recs = recs.select("*", pos.alias("pos")).where(
        F.col("likes").isNotNull() & F.col("retweets").isNotNull() & F.col("pos").isNotNull())
    want_likes = F.col("likes") + F.pmod("pos", F.lit(100))
    want_rts = F.col("retweets") + F.pmod("pos", F.lit(50))
    want_score = (F.col("total_likes") + F.col("total_retweets")) / F.lit(1000)
    checks = [
        ("total_likes", ~F.coalesce(F.col("total_likes") == want_likes, F.lit(False))),
        ("total_retweets", ~F.coalesce(F.col("total_retweets") == want_rts, F.lit(False))),
        ("viral_score", ~F.coalesce(F.abs(F.col("viral_score") - want_score) <= F.lit(tolerance), F.lit(False))),
    ]
    return broken_rules(recs, RECORD_KEY + ["id"], checks, "check").select("partition", "offset", "id", "check")


def viral_posts_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` post ids with the highest viral score (each id's best record)."""
    recs = distinct_records(messages(spark, data_dir), ["id", "viral_score"])
    best = (recs.where(F.col("id").isNotNull() & F.col("viral_score").isNotNull())
            .groupBy("id").agg(F.max("viral_score").alias("viral_score")))
    return top_n(best, [F.desc("viral_score"), F.asc("id")], k).select(
        F.col("rank").cast("int").alias("rank"), "id", "viral_score")


def user_post_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts by distinct posts, then records, with each account's share of records."""
    recs = distinct_records(messages(spark, data_dir), ["username", "id"])
    users = materialize(recs.where(F.col("username").isNotNull()).groupBy("username")
                        .agg(F.count_distinct("id").alias("posts"), F.count(F.lit(1)).alias("records")))
    total = users.agg(F.sum("records")).scalar()
    ranked = rank_by_count(users, "username", ["posts", "records"])
    return ranked.select("username", "posts", "records", (F.col("records") / total).cast("double").alias("share"), "rank")


def resent_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids that arrived under two or more send-batch stamps."""
    recs = (distinct_records(messages(spark, data_dir), ["id", "streaming_timestamp"], exact={"streaming_timestamp": text_only})
            .withColumnRenamed("streaming_timestamp", "st"))
    return (recs.where(F.col("id").isNotNull() & F.col("st").isNotNull()).groupBy("id")
            .agg(F.count_distinct("st").alias("batches"), F.count(F.lit(1)).alias("records"),
                 F.min("st").alias("first_stamp"), F.max("st").alias("last_stamp"))
            .where(F.col("batches") >= 2))


def post_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered state of every post id (by timestamp, partition, offset) and deliveries."""
    from hashflow.operators.state import latest_post_state
    fields = ["id", "streaming_timestamp", "total_likes", "total_retweets", "viral_score"]
    return latest_post_state(distinct_records(messages(spark, data_dir), fields, ["timestamp"]))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition: last commit, partition end and records left to read."""
    ends = messages(spark, data_dir).groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    commits = table(spark, data_dir, "group_offsets")
    last = (commits.groupBy("group_id", "partition")
            .agg(F.max(F.struct("committed_at", "committed_offset")).alias("l"))
            .select("group_id", "partition", F.col("l.committed_offset").alias("committed_offset"),
                    F.col("l.committed_at").alias("committed_at")))
    # Every group is reported on every partition of the topic; the partition list
    # is bounded by the topic's partition count.
    partitions = ends.agg(F.collect_list(F.struct("partition", "end_offset"))).scalar()
    grid = (commits.select("group_id").distinct()
            .select("group_id", F.explode(partitions).alias("pe"))
            .select("group_id", "pe.partition", "pe.end_offset"))
    return (grid.join(last, ["group_id", "partition"], "left")
            .select("group_id", "partition", "committed_offset", "committed_at", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag")))


def consumer_catchup_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition: lag, the group's commit rate there (offsets per
    second between its first and last commit) and the seconds it needs to catch up
    at that rate (null without lag or without a positive rate)."""
    commits = table(spark, data_dir, "group_offsets")
    span = (commits.groupBy("group_id", "partition")
            .agg(F.min(F.struct("committed_at", "committed_offset")).alias("f"),
                 F.max(F.struct("committed_at", "committed_offset")).alias("l")))
    seconds = (F.unix_micros("l.committed_at") - F.unix_micros("f.committed_at")) / F.lit(1_000_000)
    rate = F.when(seconds > 0, (F.col("l.committed_offset") - F.col("f.committed_offset")) / seconds)
    rates = span.select("group_id", "partition", rate.alias("rate"))
    lag = consumer_lag_report(spark, data_dir).join(rates, ["group_id", "partition"], "left")
    eta = F.when((F.col("rate") > 0) & F.col("lag").isNotNull(), F.col("lag") / F.col("rate"))
    return lag.select("group_id", "partition", "lag", "rate", eta.alias("eta_seconds"))


def account_posting_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Each account's posting on the topic, split where it was silent for over ``gap_seconds``.

    People pause; an account whose session spans hours with thousands of posts is a program.
    """
    recs = distinct_records(messages(spark, data_dir), ["username", "id"], ["timestamp"]).where("username is not null")
    return sessions(recs, "username", "id", gap_seconds).withColumnRenamed("items", "posts")


def consumer_lag_history(spark: SparkSession, data_dir: str, block_seconds: int = 300) -> DataFrame:
    """How many records each consumer group was behind at the moment of every commit.

    Commits and records form one timeline per topic partition; a commit looks up the greatest
    offset before it. Timelines are cut into blocks of time, so that no task holds a whole partition.
    """
    log = F.struct("topic", "partition").alias("log")
    # Records go before commits of the same microsecond.
    commits = table(spark, data_dir, "group_offsets").distinct().select(
        log, (F.unix_micros("committed_at") * 2 + 1).alias("at"), F.lit(None).cast("bigint").alias("offset"),
        "group_id", "committed_at", "committed_offset")
    records = messages(spark, data_dir).select(log, (F.unix_micros("timestamp") * 2).alias("at"), "offset")
    line = prior_max(commits.unionByName(records, allowMissingColumns=True), "log", "at", "offset", block_seconds * 2 * MICROS)
    end = F.coalesce(F.col("_prior") + 1, F.lit(0).cast("bigint"))
    return line.where("group_id is not null").select(
        "group_id", "log.topic", "log.partition", "committed_at", "committed_offset", end.alias("end_offset"),
        (end - F.col("committed_offset")).alias("lag"))


def _kept_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that a rebuilt topic keeps: the first of every post."""
    return first_deliveries(parse_fields(messages(spark, data_dir), ["id"], [*RECORD_KEY, "topic", "timestamp"]))


def rebuild_clean_topic(spark: SparkSession, data_dir: str, servers: str | None = None, topic: str | None = None) -> DataFrame:
    """The topic with every post once: no repeats, resends or unusable records, and offsets without gaps.

    The messages are stored in the job folder and, if ``servers`` and ``topic`` are given, sent
    from there to the same partitions of that topic, in order.
    """
    if bool(servers) != bool(topic):
        raise ValueError("name both the servers and the topic, or neither")
    kept = prior_count(materialize(_kept_positions(spark, data_dir)), "partition", "offset", "new_offset")
    # Payloads are joined to the chosen positions last; copies of a position are identical.
    values = messages(spark, data_dir).select(*RECORD_KEY, "value")
    rebuilt = (kept.join(values, RECORD_KEY).dropDuplicates(RECORD_KEY)
               .select("partition", "new_offset", F.col("offset").alias("old_offset"), "timestamp", "value"))
    written = stored(rebuilt, "clean-topic")
    if servers:
        write_topic_in_order(written, servers, topic, "new_offset")
    return written


def migrate_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consumer group's last commit and the offset that continues it in the rebuilt topic."""
    last = (table(spark, data_dir, "group_offsets").groupBy("group_id", "topic", "partition")
            .agg(F.max(F.struct("committed_at", "committed_offset")).alias("l"))
            .select("group_id", "topic", "partition", "l.committed_offset"))
    return translate_offsets(last, materialize(_kept_positions(spark, data_dir)))
