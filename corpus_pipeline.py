"""From raw documents to token shards: the stages of preparing a training corpus.

Each stage takes what the one before it kept, as a table with the columns of
``documents``; the last returns one row per document of the stored token shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.llm import decontamination, mixing, near_dedup, quality, tokens
from hashflow.session import stored
from hashflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely junk or toxic than well written and clean."""
    rated = quality.rated_documents(spark, docs, data_dir)
    return rated.where(F.coalesce(F.col("rating.top_probability") >= 0.5, F.lit(True))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    copies = near_dedup.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


#: A benchmark item tells of a leak only with so many words: any text may hold "yes".
TELLING_WORDS = 8


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item of at least TELLING_WORDS words."""
    items = read_table(spark, data_dir, "benchmark").where(mixing.word_count(F.col("text")) >= TELLING_WORDS)
    leaks = decontamination.benchmark_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document is repeated as often as the mix takes it."""
    mixed = mixing.mix_sources(docs)
    return mixed.where("repeats > 0").select("doc", F.explode(F.sequence(F.lit(1), "repeats"))).select("doc.*")


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token shards and return each stored document's position, length and checksum."""
    return tokens.tokenized(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
