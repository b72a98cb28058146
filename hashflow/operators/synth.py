"""Reproducible synthetic posts, generated on the executors.

Rows come from ``spark.range``; every field is a seeded hash draw of
(seed, seq, purpose), so a row depends only on its parameters, never on the
partitioning. Words are built from syllables by rule.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.functions.draws import draw_hash, draw_int, draw_time, draw_word, sample_tags
from hashflow.functions.ids import post_id
from hashflow.functions.text import tag_labels
from hashflow.functions.time import ISO_FORMAT, MICROS

DAY_US = 86_400 * MICROS
_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "to", "vi", "ber", "dan", "fel", "gor", "lin", "mar", "pel", "tor"]
# Words are one or two syllables drawn from the list above.
WORDS = ["".join(p) for n in (1, 2) for p in itertools.product(_SYLLABLES, repeat=n)]


def draw_fields(spark: SparkSession, n: int, seed: int, end_us: int, days: int = 30) -> DataFrame:
    """seq 1..n with likes 0..500, retweets 0..100, created_at in the ``days`` before the end, username."""
    seq = F.col("seq")
    name = F.concat(draw_word(seed, seq, "user-a", WORDS), draw_word(seed, seq, "user-b", WORDS), F.lit("_"),
                    draw_int(seed, seq, "user-n", 0, 99).cast("string"))
    return spark.range(1, n + 1).withColumnRenamed("id", "seq").select(
        "seq", draw_int(seed, seq, "likes", 0, 500).alias("likes"),
        draw_int(seed, seq, "retweets", 0, 100).alias("retweets"),
        draw_time(seed, seq, "created", end_us - days * DAY_US, end_us).alias("created_at"),
        name.alias("username"))


def sentence(seed: int, seq: Column, lo: int = 4, hi: int = 12) -> Column:
    """A capitalised sentence of ``lo..hi`` words ending in '.'."""
    count = draw_int(seed, seq, "words", lo, hi)
    words = F.transform(F.sequence(F.lit(1), count), lambda i: F.element_at(
        F.array(*[F.lit(w) for w in WORDS]), (F.pmod(draw_hash(seed, seq, "word", i), F.lit(len(WORDS))) + 1).cast("int")))
    text = F.array_join(words, " ")
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30), F.lit("."))


def draw_tags(spark: SparkSession, n: int, seed: int, pool: list[str]) -> DataFrame:
    """seq 1..n with one to four distinct pool tags each."""
    pool_col = F.array(*[F.lit(t) for t in pool])
    return spark.range(1, n + 1).select(F.col("id").alias("seq"),
                                        sample_tags(seed, F.col("id"), pool_col).alias("hashtags"))


def generate_posts(spark: SparkSession, n: int, seed: int, pool: list[str], end_us: int) -> DataFrame:
    """A corpus of ``n`` posts with the stored post domains and no nulls."""
    fields = draw_fields(spark, n, seed, end_us)
    pool_col = F.array(*[F.lit(t) for t in pool])
    seq = F.col("seq")
    tags = sample_tags(seed, seq, pool_col)
    return fields.select(
        post_id(seq).alias("id"),
        F.concat(sentence(seed, seq), F.lit(" "), tag_labels(tags)).alias("text"),
        "username", F.date_format("created_at", ISO_FORMAT).alias("created_at"),
        tags.alias("hashtags"), "likes", "retweets")
