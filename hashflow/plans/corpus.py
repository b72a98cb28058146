"""Jobs over the stored corpus (``posts``): checks, labels, enrichment and files.

The corpus is an ordered list; ``seq`` is a row's 1-based stored position,
repeated rows included. Rows with the same id are identical copies.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions.ids import digits_to_seq, post_id
from hashflow.functions.text import first_sentence, hash_tokens, tag_labels
from hashflow.functions.time import display_time, iso_time, parse_iso_time
from hashflow.operators.counts import usage_summary
from hashflow.operators.decode import explode_tags, parse_fields
from hashflow.operators.enrich import add_engagement, add_viral_score, assign_batches, stamp_ingest
from hashflow.operators.quality import broken_rules, post_rule_checks
from hashflow.operators.ranking import sorted_positions
from hashflow.operators.repair import repair_posts
from hashflow.operators.sending import ResumableSend
from hashflow.plans.common import messages, posts
from hashflow.schema import POST_COLUMNS
from hashflow.session import job_folder, stored
from hashflow.sources.corpus import (
    corpus_files_summary,
    read_posts,
    replace_posts,
    with_read_position,
    with_stored_position,
    write_posts,
    write_posts_json_arrays,
)
from hashflow.sources.tables import read_tag_pool
from hashflow.sources.topic import encode_posts, write_topic

# Send schedule used when publishing: batch b is stamped at this UTC time plus 2 s per batch.
PUBLISH_START_US = 1_706_745_600 * 1_000_000  # 2024-02-01T00:00:00Z
PUBLISH_EVERY_SECONDS = 2.0
# The same for posts that an interrupted run left over.
RESUME_START_US = 1_773_489_600 * 1_000_000  # 2026-03-14T12:00:00Z


def _distinct_posts(spark, data_dir, *cols):
    """One row per post id (copies are identical, so a distinct on the columns suffices)."""
    return posts(spark, data_dir).select("id", *cols).distinct()


def _positioned(spark, data_dir):
    return with_stored_position(posts(spark, data_dir))


def corpus_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus post and rule it breaks, including ids stored more than once.

    Rules are evaluated row by row before any shuffle; only (id, rule) pairs and
    the ids themselves (for the repeat count) are shuffled, never the post text.
    """
    pool = read_tag_pool(spark, data_dir)
    stored = posts(spark, data_dir)
    checks = post_rule_checks(pool, F.col("id"), F.col("hashtags"), F.col("likes"), F.col("retweets"),
                              F.col("created_at"))
    checks += [
        ("text", F.coalesce(F.length("text") == 0, F.lit(True))),
        ("username", F.coalesce(F.length("username") == 0, F.lit(True))),
    ]
    per_row = broken_rules(stored, ["id"], checks)
    repeated = (stored.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
                .select("id", F.lit("repeated").alias("rule")))
    return per_row.unionByName(repeated).distinct()


def text_tag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose text does not end with their tags written as '#tag'."""
    df = _distinct_posts(spark, data_dir, "text", "hashtags")
    has_tags = F.coalesce(F.exists("hashtags", lambda t: t.isNotNull()), F.lit(False))
    ends_ok = F.coalesce(F.col("text").endswith(F.concat(F.lit(" "), tag_labels("hashtags"))), F.lit(False))
    return df.where(has_tags & ~ends_ok).select("id", hash_tokens("text").alias("text_tags"), "hashtags")


def iso_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation times parsed as UTC and labelled in ISO-8601 and display form."""
    df = _distinct_posts(spark, data_dir, "created_at").select("id", parse_iso_time("created_at").alias("created_ts"))
    return df.select("id", "created_ts", iso_time("created_ts").alias("iso"), display_time("created_ts").alias("display"))


def format_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit ids with their number and the id formatted from it (at least six digits)."""
    df = _distinct_posts(spark, data_dir).select("id", digits_to_seq("id").alias("seq")).where("seq is not null")
    return df.select("id", "seq", post_id("seq").alias("formatted"))


def compose_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's tag labels and the text a generator writes: first sentence, space, labels."""
    df = _distinct_posts(spark, data_dir, "text", "hashtags")
    labels = tag_labels("hashtags")
    return df.select("id", labels.alias("labels"),
                     F.concat(first_sentence("text"), F.lit(" "), labels).alias("composed"))


def hourly_created_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag occurrences per hour of post creation (UTC)."""
    df = _distinct_posts(spark, data_dir, "created_at", "hashtags").select(
        "id", F.date_trunc("hour", parse_iso_time("created_at")).alias("hour"), "hashtags").where("hour is not null")
    occ = explode_tags(df, keep=["hour"]).where(F.col("hashtag").isNotNull())
    return occ.groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("count"))


def corpus_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generator's usage table: '#tag' and count, most common first, ties first-seen first."""
    df = posts(spark, data_dir).select(digits_to_seq("id").cast("decimal(38,0)").alias("n"), "hashtags")
    return usage_summary(explode_tags(df, keep=["n"]), "n")


def corpus_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats included) and MiB of the files holding the corpus."""
    return corpus_files_summary(posts(spark, data_dir))


def corpus_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as JSON Lines and as JSON arrays, read both back and compare them; returns the array form."""
    folder = job_folder(spark, "corpus-round-trip")
    corpus = posts(spark, data_dir)
    write_posts(corpus, f"{folder}/lines", "json")
    write_posts_json_arrays(corpus, f"{folder}/arrays")
    forms = [read_posts(spark, f"{folder}/lines", json_array=False), read_posts(spark, f"{folder}/arrays", json_array=True)]
    # Sums of row hashes do not depend on the order of rows.
    sums = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*POST_COLUMNS).cast("decimal(38,0)"))).first() for df in [corpus, *forms]]
    if any(s != sums[0] for s in sums):
        raise ValueError(f"the corpus read back from {folder} differs from what was written")
    return forms[1]


def dedupe_corpus(corpus: DataFrame, path: str) -> int:
    """Write one row per post id to ``path`` (replacing it) and return the rows removed."""
    cleaned = corpus.select(*POST_COLUMNS).distinct()
    write_posts(cleaned, path, "parquet")
    kept = corpus.sparkSession.read.parquet(path).count()
    return corpus.count() - kept


def corpus_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus without repeated entries, as written to the job folder."""
    folder = job_folder(spark, "corpus-dedupe")
    removed = dedupe_corpus(posts(spark, data_dir), folder)
    print(f"corpus_dedupe: removed {removed} repeated rows")
    return spark.read.parquet(folder).select(*POST_COLUMNS)


def repair_corpus(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The corpus ready for publishing: one entry per post, times and tags in the generator's form.

    Posts that still lack a field are set aside in a table of their own beside it (``state=incomplete``), with what is missing.
    """
    state = F.when(F.size("missing") == 0, "complete").otherwise("incomplete")
    tables = replace_posts(repair_posts(posts(spark, data_dir)).withColumn("state", state), folder or job_folder(spark, "repaired"), "state")
    return tables.where("state = 'complete'").select(*POST_COLUMNS)


def encode_posts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus row as a UTF-8 JSON payload of its seven fields."""
    return _positioned(spark, data_dir).select("seq", "id", encode_posts(POST_COLUMNS).alias("value"))


def assign_send_batches(spark: SparkSession, data_dir: str, batch_size: int = 2250) -> DataFrame:
    """Send batch number and position within the batch for every corpus row."""
    return assign_batches(_positioned(spark, data_dir), batch_size).select("seq", "id", "batch_no", "pos")


def stamp_ingest_fields(spark: SparkSession, data_dir: str, batch_size: int = 2250) -> DataFrame:
    """Each row's batch ingest time and per-row batch identifier."""
    df = assign_batches(_positioned(spark, data_dir), batch_size)
    return stamp_ingest(df, PUBLISH_START_US, PUBLISH_EVERY_SECONDS).select("seq", "streaming_timestamp", "batch_id")


def add_engagement_totals(spark: SparkSession, data_dir: str, batch_size: int = 2250) -> DataFrame:
    """Engagement totals that grow with the row's position in its send batch."""
    df = add_engagement(assign_batches(_positioned(spark, data_dir), batch_size))
    return df.select("seq", "total_likes", "total_retweets")


def add_viral_score_job(spark: SparkSession, data_dir: str, batch_size: int = 2250) -> DataFrame:
    """The viral score of every corpus row: engagement totals summed over 1000."""
    df = add_viral_score(add_engagement(assign_batches(_positioned(spark, data_dir), batch_size)))
    return df.select("seq", "viral_score")


def prepare_messages(corpus: DataFrame, batch_size: int = 1000, start_us: int = PUBLISH_START_US,
                     every_seconds: float = PUBLISH_EVERY_SECONDS) -> DataFrame:
    """Positioned corpus rows with the five producer fields and the JSON ``value`` to send."""
    df = stamp_ingest(add_viral_score(add_engagement(assign_batches(corpus, batch_size))), start_us, every_seconds)
    fields = POST_COLUMNS + ["total_likes", "total_retweets", "viral_score", "streaming_timestamp", "batch_id"]
    return df.withColumn("value", encode_posts(fields))


def send_messages(msgs: DataFrame, send: Callable[[DataFrame], DataFrame], batch_size: int, report_every: float = 5.0) -> DataFrame:
    """Pass the messages to ``send``, which returns those it sent, and return these.

    While it runs, progress is printed every ``report_every`` seconds from the tasks
    finished so far; totals are printed at the end.
    """
    tracker = msgs.sparkSession.sparkContext.statusTracker()
    done = threading.Event()

    def report() -> None:
        while not done.wait(report_every):
            stages = [tracker.getStageInfo(i) for i in tracker.getActiveStageIds()]
            finished = sum(st.numCompletedTasks for st in stages if st)
            total = sum(st.numTasks for st in stages if st)
            print(f"PROGRESS {time.strftime('%Y-%m-%d %H:%M:%S')}: {finished}/{total} tasks of the send finished")

    started = time.monotonic()
    watcher = threading.Thread(target=report, daemon=True)
    watcher.start()
    try:
        sent = send(msgs)
    finally:
        done.set()
        watcher.join()
    seconds = time.monotonic() - started
    count = sent.count()
    rate = count / seconds if seconds > 0 else 0.0
    print(f"sent {count} messages in {seconds:.2f} s ({rate:.2f} per second), batch size {batch_size}")
    return sent


def publish_corpus_to_topic(spark: SparkSession, data_dir: str, batch_size: int = 1000, report_every: float = 5.0,
                            servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Publish the corpus in consecutive stamped batches and return the fields of the messages written.

    The messages are written to Parquet files in the job folder and, if ``servers`` and
    ``topic`` are given, sent from there to Kafka.
    """
    if bool(servers) != bool(topic):
        raise ValueError("name both the servers and the topic, or neither")

    def send(msgs: DataFrame) -> DataFrame:
        written = stored(msgs.select("seq", "id", "batch_no", "pos", "total_likes", "total_retweets", "viral_score",
                                     "streaming_timestamp", "batch_id", "value"), "messages")
        if servers:
            write_topic(written, servers, topic)
        return written

    return send_messages(prepare_messages(_positioned(spark, data_dir), batch_size), send, batch_size, report_every).drop("value")


def publish_corpus(spark: SparkSession, path: str, sink=None, json_array: bool = False, batch_size: int = 1000,
                   report_every: float = 5.0, servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Publish a JSON corpus (one array per file, or JSON Lines) as stamped, enriched messages.

    Rows keep their stored order (``with_read_position``), are cut into send
    batches, stamped, given engagement totals and a viral score, and encoded as
    one JSON payload each. ``sink`` receives the DataFrame of messages; without one
    they go to the Kafka ``topic`` on ``servers``. While it runs, progress is printed every
    ``report_every`` seconds from the tasks finished so far; totals are printed
    at the end. Returns the messages sent.
    """
    if sink is None:
        if not (servers and topic):
            raise ValueError("name the servers and the topic to publish to, or give a sink")
        sink = partial(write_topic, servers=servers, topic=topic)

    def send(msgs: DataFrame) -> DataFrame:
        sink(msgs.select("value", "seq"))
        return msgs

    corpus = with_read_position(read_posts(spark, path, json_array))
    return send_messages(prepare_messages(corpus, batch_size), send, batch_size, report_every)


def finish_interrupted_publish(spark: SparkSession, data_dir: str, batch_size: int = 1000, folder: str | None = None,
                               sink: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Send the corpus posts that never reached the topic, and return the messages sent.

    Posts are numbered by the length of their id, then the id; batches, stamps and engagement
    follow from that number. ``sink`` receives the messages part by part, such as
    ``partial(write_topic, servers=..., topic=...)``; without one they are added to Parquet files
    in ``folder``. A run that stops is taken up again by calling this with the same ``folder``.
    """
    folder = folder or job_folder(spark, "finish-publish")
    delivered = parse_fields(messages(spark, data_dir), ["id"]).where("id is not null").distinct()
    left = posts(spark, data_dir).select("id").distinct().join(delivered, "id", "left_anti")
    numbered = sorted_positions(left, [F.length("id"), F.col("id")]).select("id", (F.col("_pos") + 1).alias("seq"))
    corpus = posts(spark, data_dir).select(*POST_COLUMNS).join(numbered, "id").dropDuplicates(["seq"])
    msgs = prepare_messages(corpus, batch_size, RESUME_START_US).withColumn("value", F.col("value").cast("string"))

    def to_files(part: DataFrame) -> None:
        part.select("value").write.mode("append").parquet(f"{folder}/sent")

    columns = ["seq", "id", "batch_no", "pos", "total_likes", "total_retweets", "viral_score", "streaming_timestamp", "batch_id", "value"]
    return send_messages(msgs.select(*columns), lambda m: ResumableSend(spark, folder).run(m, sink or to_files), batch_size)
