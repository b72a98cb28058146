"""Cutting a corpus into shards of near equal bytes by a histogram sort.

Documents are ordered by the hash of their text, so equal texts lie side by side.
Each round counts the exact bytes between candidate boundaries over all partitions
and narrows the search around the wanted splitters; only counts reach the driver.
Once all splitters are near enough, the documents are exchanged once.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.session import stored
from hashflow.sources.tables import read_table

KEY_END = 1 << 63


class Splitter(NamedTuple):
    """Rows ordered before (text_key, row_key) lie below the splitter."""

    text_key: int
    row_key: int


class Search(NamedTuple):
    """A splitter lies among the keys from low up to high; ``below`` bytes lie before low.

    ``text_key`` is null while text keys are searched; then it is the text whose copies must be cut.
    """

    text_key: int | None
    low: int
    high: int
    below: int


def _histogram(keys: DataFrame, searches: set[Search], probes: int) -> dict[Search, list[int]]:
    """Bytes in each of ``probes`` equal steps of each search's range."""
    parts = []
    for at, s in enumerate(order := sorted(searches, key=str)):
        width = -(-(s.high - s.low) // probes)
        key = "text_key" if s.text_key is None else "row_key"
        inside = f"{key} between {s.low} and {s.high - 1}" + ("" if s.text_key is None else f" and text_key = {s.text_key}")
        parts.append(f"case when {inside} then {at * probes}L + ({key} - {s.low}L) div {width}L end")
    rows = (keys.select("size", F.explode(F.array_compact(F.array(*map(F.expr, parts)))).alias("step"))
            .groupBy("step").agg(F.sum("size").alias("size")).collect())
    counts = {s: [0] * probes for s in order}
    for r in rows:
        counts[order[r.step // probes]][r.step % probes] = r.size
    return counts


def find_splitters(keys: DataFrame, shards: int, tolerance: float, probes: int = 1024) -> list[Splitter]:
    """The ``shards - 1`` boundaries that leave each shard within ``tolerance`` of its share of bytes.

    A boundary falls between different texts where that is near enough and cuts a
    group of equal texts only where the group is too large for it.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    found: dict[int, Splitter] = {}
    open_ = {i: Search(None, 0, KEY_END, 0) for i in range(1, shards)}
    while open_:
        counts = _histogram(keys, set(open_.values()), probes)
        for i, s in list(open_.items()):
            want, below, width = total * i / shards, s.below, -(-(s.high - s.low) // probes)
            for step, size in enumerate(counts[s]):
                if below + size >= want:
                    break
                below += size
            low = s.low + step * width
            high = min(low + width, s.high)
            near, gap = min(((low, want - below), (high, below + size - want)), key=lambda x: x[1])
            at = Splitter(near, 0) if s.text_key is None else Splitter(s.text_key, near)
            if gap <= slack or high - low == 1 and s.text_key is not None:
                found[i] = at
                del open_[i]
            elif high - low == 1:
                open_[i] = Search(low, 0, KEY_END, below)
            else:
                open_[i] = Search(s.text_key, low, high, below)
    return [found[i] for i in sorted(found)]


def _shard(splitters: list[Splitter]) -> Column:
    past = [(F.expr(f"text_key > {s.text_key}L or text_key = {s.text_key}L and row_key >= {s.row_key}L")).cast("int")
            for s in splitters]
    return reduce(lambda a, b: a + b, past, F.lit(0))


def shard_by_bytes(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text",
                   tolerance: float = 0.002) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its size, shard and slot in the shard.

    A document's size is its text's UTF-8 bytes plus one (null: one). Shard sizes differ
    from an equal share by ``tolerance`` at most, or by a document where documents are
    larger than that. Slots count from 0 without gaps. Rows that repeat both id and text
    stay together. An empty table gives no rows.
    """
    keyed = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        (F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 1).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(docs[text]), 1).alias("text_key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(1), docs[doc_id]), 1).alias("row_key"))
    keys = stored(keyed.select("size", "text_key", "row_key"), "shard-keys")
    splitters = find_splitters(keys, shards, tolerance)
    exchanged = stored(
        keyed.withColumn("shard", _shard(splitters))
        .repartitionByRange("shard", "text_key", "row_key").sortWithinPartitions("shard", "text_key", "row_key")
        .select("doc", "size", "shard", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row")), "shards")
    # One row per shard and partition: as many as the exchange had tasks, and the shards.
    runs = exchanged.groupBy("part", "shard").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    places = runs.select("part", "shard", (before - F.col("first")).alias("shift"))
    return (exchanged.join(F.broadcast(places), ["part", "shard"])
            .select("doc", "size", "shard", (F.col("row") + F.col("shift")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(docs).select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
