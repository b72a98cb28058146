"""Exact de-duplication behind two Bloom filters, so that only rows that may repeat are shuffled.

The first pass marks the bits that more than one text falls on; the second pass does
the same under another hash, counting only the texts the first filter let through.
A text that misses either filter is certainly unique and passes straight through.
Only the rest is grouped by its digest. False positives cost a little shuffling and
never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.session import stored
from hashflow.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits of each filter. Its table holds at most FILTER_BITS / 64 rows of 16 bytes, whatever the corpus.
FILTER_BITS = 1 << 26


def text_digest(text: str) -> Column:
    """SHA-256 of the text with A to Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), 256)


def _bit(digest: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), digest), F.lit(FILTER_BITS))


def repeated_bits(digests: DataFrame, seed: int) -> DataFrame:
    """The Bloom filter of texts that share a bit: one row (word, bits) per 64 bits with any set."""
    return _words(digests.select(_bit("digest", seed).alias("bit")).groupBy("bit").count().where("count > 1"), seed)


def set_bits(digests: DataFrame, seed: int) -> DataFrame:
    """The Bloom filter of all ``digests``, in the same form."""
    return _words(digests.select(_bit("digest", seed).alias("bit")), seed)


def _words(bits: DataFrame, seed: int) -> DataFrame:
    return (bits.groupBy(F.expr("shiftright(bit, 6)").alias(f"word{seed}"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias(f"bits{seed}")))


def may_repeat(rows: DataFrame, bits: DataFrame, seed: int) -> DataFrame:
    """``rows`` with a flag ``maybe{seed}``: does the row's digest fall on a set bit?"""
    bit = _bit("digest", seed)
    return (rows.join(F.broadcast(bits), F.shiftright(bit, 6) == F.col(f"word{seed}"), "left")
            .withColumn(f"maybe{seed}", F.coalesce(F.getbit(f"bits{seed}", bit.bitwiseAND(63)) == 1, F.lit(False)))
            .drop(f"word{seed}", f"bits{seed}"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A to Z; null equals the empty
    text. Of equal texts the row with the largest id stays (``keep_id``); a null id is
    smaller than any other, and rows that repeat id and text share their flag. The
    input's columns keep their names inside ``doc``, so none can clash.
    """
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[doc_id].alias("id"),
                       text_digest(text).alias("digest"))
    digests = stored(rows.select("digest", "id"), "text-digests")
    first = stored(repeated_bits(digests, 1), "repeated-bits")
    suspects = may_repeat(digests, first, 1).where("maybe1")
    second = stored(repeated_bits(suspects, 2), "repeated-bits")
    groups = (may_repeat(suspects, second, 2).where("maybe2")
              .groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = stored(groups, "repeated-texts")  # apart from the join below, whose large groups can then be split
    marked = may_repeat(may_repeat(rows, first, 1), second, 2)
    alone = marked.where("not (maybe1 and maybe2)").select(
        "doc", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "id", "digest")
    shared = marked.where("maybe1 and maybe2").join(groups, "digest").select(
        "doc", "keep_id", "group_size", "id", "digest")
    return alone.unionByName(shared).select(
        "doc", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_duplicates(docs).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")
