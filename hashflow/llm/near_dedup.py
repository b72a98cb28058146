"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two texts that are similar enough must share a shingle among the first few of each, in
any common order of shingles. The order puts rare shingles first, so most texts are
indexed by single shingles that nearly no other text has. Where a text's first shingles
are frequent ones, that prefix is extended by one and pairs of shingles are indexed
instead, which far fewer texts share. Only texts that meet under a key are compared,
shingle set against shingle set, so no link is missed and none is guessed.

Texts with equal shingle sets count as one. Under a key, all texts are first compared
with the one that meets others most often; only texts that are then still in different
groups are compared further, and of those only the ones whose set parities differ little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.llm.exact_dedup import may_repeat, set_bits
from hashflow.llm.words import gram_hashes, mixed, release_memory, slices, span_hashes, split_words, word_hashes
from hashflow.operators.components import connected_components
from hashflow.session import stored
from hashflow.sources.tables import read_table

#: Shingle frequencies are kept for so many hash buckets, whatever the corpus.
BUCKETS = 1 << 22
#: Shingles of more than this share of all documents are indexed in pairs.
FREQUENT = 0.05
#: Bits of a set's parities: each shingle flips one, so two sets differ in at least as many shingles as bits.
PARITIES = 512


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, hashed and sorted; a shorter text is one shingle.

    A to Z are lower-cased. A text without words has none.
    """
    for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
        found = split_words(part.column(0), fold=True)
        hashes = word_hashes(found)
        grams = gram_hashes(hashes, words)
        for low, high in zip(found.first[:-1], found.first[1:]):
            if high - low >= words:
                yield np.unique(grams[low: high - words + 1])
            else:
                yield span_hashes(hashes[low:high], np.zeros(1, int), np.array([high - low])) if high > low else grams[:0]


def frequencies(docs: DataFrame, text: str, words: int) -> tuple[np.ndarray, int]:
    """The order class of each bucket of shingles, and the class from which they are frequent.

    Classes are the binary logarithm of how many documents hold a shingle of the bucket.
    Each task counts all of its documents and reports the buckets above its mean; those
    that stay rare are class 0. Any fixed classes give a right join; good ones give a fast one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS, np.int32), 0
        for batch in batches:
            for found in shingle_sets(batch.column(0), words):
                np.add.at(total, (found % np.uint64(BUCKETS)).astype(np.int64), 1)
                rows += 1
        at = np.flatnonzero(total > total.mean() + 2 * np.sqrt(total.mean()))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1), pa.int32()), pa.array(np.append(total[at], rows), pa.int64())],
                                         names=["bucket", "n"])
        del total
        release_memory()

    sums = (docs.select(docs[text].alias("text")).mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).where("n >= 8 or bucket < 0")
            .select("bucket", F.log2(F.greatest("n", F.lit(1))).cast("float").alias("level")).toArrow())
    bucket, level = sums["bucket"].to_numpy(), sums["level"].to_numpy()
    classes = np.zeros(BUCKETS + 1, np.uint8)
    classes[bucket] = level.astype(np.uint8)
    documents = max(2.0 ** level[bucket < 0].max(initial=0), 1)
    return classes[:BUCKETS], max(4, int(np.ceil(np.log2(documents * FREQUENT))))


def index_keys(shingles: np.ndarray, classes: np.ndarray, frequent: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a shingle set meets every set that is similar enough.

    With each key comes how many shingles can be shared with a set whose first common
    shingles it stands for: those of the key and all that follow.
    """
    if not len(shingles):
        return shingles, shingles
    level = classes[(shingles % np.uint64(BUCKETS)).astype(np.int64)].astype(np.uint64)
    prefix = len(shingles) + (-len(shingles) * percent // 100) + 1
    order = np.argsort(level << np.uint64(58) | shingles >> np.uint64(6), kind="stable")[: prefix + 1]
    first, often, rest = shingles[order], level[order] >= frequent, len(shingles) - np.arange(len(order))
    pairs = first[often]
    low, high = np.triu_indices(len(pairs), 1)
    alone = ~often[:prefix]
    return (np.concatenate([first[:prefix][alone], mixed(pairs[low] * np.uint64(3) + pairs[high])]),
            np.concatenate([rest[:prefix][alone], rest[often][high] + 1]))


def parities(shingles: np.ndarray) -> np.ndarray:
    """PARITIES bits in 64-bit words: whether an odd number of shingles falls on each."""
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % PARITIES, minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signature(text: Column, words: int, percent: int, classes: np.ndarray, frequent: int) -> Column:
    """A text's number of shingles, a number for their set, its parities and its index keys.

    Equal sets have equal numbers; the 64 bits come from a cryptographic digest.
    """

    def sign(texts: pa.Array) -> pa.Array:
        n, node, bits, keys, rest = [], [], [], [], []
        for found in shingle_sets(texts, words):
            n.append(len(found))
            node.append(int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "big", signed=True))
            bits.append(parities(found))
            own, left = index_keys(found, classes, frequent, percent)
            keys.append(own.view(np.int64))
            rest.append(left.astype(np.int32))
        ends = pa.array(np.cumsum([0] + [len(k) for k in keys]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x) if x else [], kind))
                 for x, kind in ((keys, pa.int64()), (rest, pa.int32()))]
        del keys, rest
        release_memory()
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(bits, pa.list_(pa.int64())), *lists],
                                          names=["n", "node", "bits", "keys", "rest"])

    return F.arrow_udf(sign, "struct<n: long, node: long, bits: array<long>, keys: array<long>, rest: array<int>>")(text)


def _shingles(text: Column, words: int) -> Column:
    def sets(texts: pa.Array) -> pa.Array:
        found = list(shingle_sets(texts, words))
        ends = np.cumsum([0] + [len(x) for x in found])
        joined = pa.array(np.concatenate(found).view(np.int64) if found else [], pa.int64())
        del found
        release_memory()
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), joined)

    return F.arrow_udf(sets, "array<long>")(text)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of sets whose similarity is at least ``percent``."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))

    def common(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
                         for x, y in zip(a, b)], pa.int64())

    both = pairs.join(left, "a").join(right, "b")
    shared = both.select("a", "b", (F.size("sa") + F.size("sb")).alias("n"), F.arrow_udf(common, "long")("sa", "sb").alias("common"))
    return shared.where(F.col("common") * 100 >= (F.col("n") - F.col("common")) * percent).select("a", "b")


def _may_link(percent: int) -> Column:
    """Can two sets that meet under a key, of n and nb shingles with rest and restb left, be similar enough?"""
    common = F.least("rest", "restb")
    return common * 100 >= (F.col("n") + F.col("nb") - common) * percent


def _parities_allow(percent: int) -> Column:
    """Can two sets of n and nb shingles be similar enough, as far as their parities tell?"""
    differ = reduce(add, (F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("bitsb", F.lit(i)))) for i in range(PARITIES // 64)))
    return differ * (100 + percent) <= (F.col("n") + F.col("nb")) * (100 - percent)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of each row of ``docs``.

    Two texts link when the Jaccard similarity of their sets of ``words``-word shingles
    is at least ``percent`` percent; a component is what links reach, named by its
    smallest id (ids that are null aside). A null text, or one without words, has no
    shingles and links with nothing, not even its like.
    """
    classes, frequent = frequencies(docs, text, words)
    signed = stored(docs.select(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("text_key"),
                                _signature(docs[text], words, percent, classes, frequent).alias("s"))
                    .select("id", "text_key", "s.*"), "signatures")
    sets = stored(signed.where("n > 0").groupBy("node").agg(
        F.min("id").alias("id"), F.min("text_key").alias("text_key"), F.first("n").alias("n"),
        F.first("bits").alias("bits"), F.first(F.arrays_zip("keys", "rest")).alias("keys")), "sets")
    met = sets.select(F.explode("keys.keys").alias("key")).groupBy("key").count().where("count > 1")
    members = stored(sets.select("node", "n", F.inline("keys").alias("key", "rest")).join(met.select("key"), "key"), "shingle-members")
    # An edited copy has shingles of its own among its first, so the original meets others under most keys.
    degrees = members.groupBy("node").count()
    pivots = (members.join(degrees, "node").groupBy("key").agg(F.max(F.struct("count", "node", "n", "rest")).alias("p"))
              .select("key", F.col("p.node").alias("b"), F.col("p.n").alias("nb"), F.col("p.rest").alias("restb")))
    pairs = stored(members.join(pivots, "key").where(_may_link(percent) & (F.col("node") != F.col("b")))
                   .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct(), "shingle-pairs")
    links = stored(_links(pairs, _wanted_sets(docs, text, words, sets, pairs), percent), "links")
    nodes = sets.select("node")
    group = stored(connected_components(nodes, links, "node", "a", "b"), "groups")

    # Texts that met under a key but are not in one group yet: compare those across groups.
    named = members.join(group, "node")
    apart = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    left = stored(named.join(apart.select("key"), "key").join(sets.select("node", "bits"), "node"), "apart")
    other = left.select("key", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("rest").alias("restb"),
                        F.col("component").alias("cb"), F.col("bits").alias("bitsb"))
    across = (left.withColumnRenamed("node", "a").join(other, "key")
              .where((F.col("a") < F.col("b")) & (F.col("component") != F.col("cb")) & _may_link(percent) & _parities_allow(percent))
              .select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti"))
    across = stored(across, "shingle-pairs")
    more = stored(_links(across, _wanted_sets(docs, text, words, sets, across), percent), "links")
    if not more.isEmpty():
        group = stored(connected_components(nodes, links.unionByName(more), "node", "a", "b"), "groups")

    least = sets.select("node", "id").join(group, "node")
    names = stored(least.groupBy("component").agg(F.min("id").alias("component_id")), "components")
    named = stored(group.join(names, "component").select("node", "component_id"), "components")
    rows = signed.where("n > 0").join(named, "node").select("id", "n", "component_id")
    alone = signed.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return rows.unionByName(alone).select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")


def _wanted_sets(docs: DataFrame, text: str, words: int, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The shingle sets of all nodes in ``pairs``, found again from the texts themselves."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .join(sets.select("node", "text_key"), "node"), "compared-texts")
    bits = set_bits(wanted.select(F.col("text_key").alias("digest")), 3)
    near = may_repeat(docs.select(F.xxhash64(docs[text]).alias("digest"), docs[text].alias("text")), bits, 3).where("maybe3")
    texts = near.groupBy("digest").agg(F.first("text").alias("text")).withColumnRenamed("digest", "text_key")
    return stored(wanted.join(texts, "text_key").select("node", _shingles(F.col("text"), words).alias("shingles")), "shingle-sets")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: shingles of four words, similarity from 85 %."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)
