"""Synthetic corpus jobs. The pool comes from the ``tag_pool`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.operators.synth import draw_fields, draw_tags, generate_posts
from hashflow.session import job_folder, use_utc
from hashflow.sources.corpus import corpus_files_summary
from hashflow.sources.tables import read_tag_pool

END_US = 1_706_745_600 * 1_000_000  # 2024-02-01T00:00:00Z
ROWS = 1_000_000
SEED = 42


def sample_post_tags(spark: SparkSession, data_dir: str, n: int = ROWS, seed: int = SEED) -> DataFrame:
    """``n`` rows of one to four distinct pool tags, drawn per row."""
    return draw_tags(spark, n, seed, read_tag_pool(spark, data_dir))


def draw_post_fields(spark: SparkSession, data_dir: str, n: int = ROWS, seed: int = SEED) -> DataFrame:
    """``n`` rows of drawn likes, retweets, creation time and user name."""
    use_utc(spark)
    return draw_fields(spark, n, seed, END_US).select("seq", "likes", "retweets", "created_at", "username")


def write_corpus(corpus: DataFrame, path: str) -> DataFrame:
    """Write a corpus as Parquet (splittable), replacing earlier output; print usage and size."""
    corpus.write.mode("overwrite").parquet(path)
    stored = corpus.sparkSession.read.parquet(path)
    usage = (stored.select(F.explode("hashtags").alias("tag")).groupBy("tag").count()
             .orderBy(F.desc("count"), "tag"))
    for row in usage.limit(1000).collect():
        print(f"#{row['tag']}: {row['count']}")
    summary = corpus_files_summary(stored).first()
    print(f"{summary['posts']} posts, {summary['size_mib']:.2f} MiB")
    return stored


def generate_post_corpus(spark: SparkSession, data_dir: str, n: int = ROWS, seed: int = SEED) -> DataFrame:
    """Generate ``n`` posts, write them to the job folder and return the stored corpus."""
    use_utc(spark)
    corpus = generate_posts(spark, n, seed, read_tag_pool(spark, data_dir), END_US)
    return write_corpus(corpus, job_folder(spark, "generated-corpus"))
