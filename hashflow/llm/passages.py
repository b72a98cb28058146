"""Removing passages that recur, found with Aho-Corasick automata over words.

A window of consecutive words recurs if the same words start anywhere else. Three steps
find all such passages and remove every occurrence:

1. *Where to look.* Of each window, the word sequence with the least hash is its anchor,
   so equal windows have equal anchors. Only windows whose anchor occurs twice can recur.
2. *Confirm.* Stretches of such windows are cut out and counted; what occurs once as a
   whole is compared window by window. What recurs is a passage.
3. *Locate.* Documents are dealt to shards. Each shard compiles the passages seen in its
   documents into an automaton and streams the documents through it; the words that any
   match covers go.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.llm.words import Words, gram_hashes, slices, split_words, word_hashes
from hashflow.session import stored
from hashflow.sources.tables import read_table

#: Words of an anchor; longer ones are rarer by chance, shorter ones fewer.
ANCHOR_WORDS = 12
#: Bits of the filter of recurring anchors: 32 MB, whatever the corpus. Collisions only cost comparisons.
FILTER_BITS = 1 << 28
#: Bytes of text of a shard, on average.
SHARD_BYTES = 6 << 20


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of some documents' words: all hashes, the anchor of the window at each word, which
    words start a window, and the anchors' own hashes once for each place they stand at."""
    hashes, size = word_hashes(words), min(ANCHOR_WORDS, window)
    n, width = len(hashes) - window + 1, window - size + 1
    if n <= 0:
        return hashes, hashes[:0], np.zeros(0, bool), hashes[:0]
    grams = gram_hashes(hashes, size) | np.uint64(1)
    least = _sliding(grams, width, np.minimum)
    whole = np.repeat(words.first[1:], np.diff(words.first))[:n] - np.arange(n) >= window
    held = np.concatenate([np.zeros(width - 1, np.uint64), np.where(whole, least, np.uint64(0)), np.zeros(width - 1, np.uint64)])
    return hashes, least, whole, grams[_sliding(held, width, np.maximum) == grams]


def recurring_anchors(docs: DataFrame, text: str, window: int) -> np.ndarray:
    """The bits of all anchors that stand at two places or more, as 64-bit words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _anchors(split_words(part.column(0)), window)[3]
                value, n = np.unique(found.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(n)], names=["anchor", "n"])

    twice = (docs.select(docs[text].alias("text")).mapInArrow(find, "anchor long, n long")
             .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    bit = F.shiftrightunsigned("anchor", 1).bitwiseAND(FILTER_BITS - 1)
    rows = (twice.select(bit.alias("bit")).groupBy(F.expr("cast(shiftright(bit, 6) as int)").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _joined(texts: pa.Array, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Words start to end of each span, joined by one space."""
    length = end - start
    ends = np.cumsum(length)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - length), length)
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), texts.take(pa.array(place)).cast(pa.string()))
    return pc.binary_join(lists, " ")


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values start and end."""
    step = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(step > 0), np.flatnonzero(step < 0)


def _stretches(docs: DataFrame, bits: np.ndarray, window: int) -> DataFrame:
    """(shard, stretch): the longest runs of windows that may recur, as text."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column(1))
                _, least, whole, _ = _anchors(words, window)
                bit = (least >> np.uint64(1)) & np.uint64(FILTER_BITS - 1)
                maybe = whole & (known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) > 0)
                start, end = _runs(maybe)
                # Windows of neighbouring documents never touch: the last words of a text start none.
                row = np.searchsorted(words.first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), _joined(words.texts(), start, end + window - 1)],
                                                 names=["shard", "stretch"])

    return docs.select("shard", "text").mapInArrow(cut, "shard int, stretch string")


def _windows(stretch: Column, window: int) -> Column:
    """The hash of each window of a stretch."""

    def hashes(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            words = split_words(part.column(0))
            grams = gram_hashes(word_hashes(words), window).view(np.int64)
            n = np.diff(words.first) - window + 1
            ends = np.cumsum(n)
            place = np.arange(ends[-1]) + np.repeat(words.first[:-1] - (ends - n), n)
            out.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(grams[place])))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))

    return F.arrow_udf(hashes, "array<long>")(stretch)


def _cut_passages(stretch: Column, places: Column, window: int) -> Column:
    """The passages of a stretch, given the places of its windows that recur."""

    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, at in zip(texts.to_pylist(), places):
            words = split_words(pa.array([text])).texts().to_pylist()
            flags = np.zeros(len(words), bool)
            flags[at.values.to_numpy()] = True
            out.append([" ".join(words[a: b + window - 1]) for a, b in zip(*_runs(flags))])
        return pa.array(out, pa.list_(pa.string()))

    return F.arrow_udf(cut, "array<string>")(stretch, places)


def recurring_passages(docs: DataFrame, window: int) -> DataFrame:
    """(shard, passage) of each passage whose windows all recur, for every shard of documents that holds it."""
    found = stored(_stretches(docs, recurring_anchors(docs, "text", window), window)
                   .withColumn("id", F.xxhash64("stretch")), "stretches")
    different = stored(found.groupBy("id", "stretch").agg(F.count("*").alias("n")), "different-stretches")
    windows = stored(different.select("id", F.col("n").alias("copies"), F.posexplode(_windows(F.col("stretch"), window)).alias("place", "window")),
                     "windows")
    # Stored apart from the join below, so that its large groups can be split.
    recur = stored(windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window"), "recurring-windows")
    places = windows.where("copies = 1").join(recur, "window").groupBy("id").agg(F.collect_list("place").alias("places"))
    once = (different.where("n = 1").join(places, "id")
            .select("id", F.explode(_cut_passages(F.col("stretch"), F.col("places"), window)).alias("passage")))
    passages = once.unionByName(different.where("n > 1").select("id", F.col("stretch").alias("passage")))
    return found.select("shard", "id").distinct().join(passages, "id").select("shard", "passage").distinct()


def covered_words(words: Words, passages: pa.Array) -> np.ndarray:
    """Which words an occurrence of any passage covers.

    Each different word of the passages is one letter of the automaton's alphabet; letter
    0 stands for all words that no passage has.
    """
    covered = np.zeros(len(words.start) + 1, np.int32)
    if not len(passages):
        return covered[:-1] > 0
    own = split_words(passages)
    coded = own.texts().dictionary_encode()
    letters = (coded.indices.to_numpy() + 1).astype("<u4")
    automaton = ahocorasick.Automaton()
    for a, b in zip(own.first[:-1], own.first[1:]):
        automaton.add_word(letters[a:b].tobytes().decode("utf-32-le", "surrogatepass"), int(b - a))
    automaton.make_automaton()
    text = pc.index_in(words.texts(), value_set=coded.dictionary).fill_null(-1).to_numpy().astype(np.int64) + 1
    for a, b in zip(words.first[:-1], words.first[1:]):
        if text[a:b].any():
            for end, length in automaton.iter(text[a:b].astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")):
                covered[a + end + 1 - length] += 1
                covered[a + end + 1] -= 1
    return np.cumsum(covered[:-1]) > 0


def remove_recurring(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of each row of ``docs``.

    Every word goes that lies in a run of ``window`` words whose sequence also starts
    anywhere else, in the same document too. Of passages that recur no copy stays. ``kept``
    has the other words, joined by one space. A null text has no words; repeated rows are
    copies of each other and lose all their windows; other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    dealt = docs.select(docs[doc_id].alias("id"), docs[text].alias("text"),
                        F.pmod(F.xxhash64(docs[doc_id], docs[text]), F.lit(shards)).cast("int").alias("shard"))
    passages = stored(recurring_passages(dealt, window), "passages")
    kind = docs.schema[doc_id].dataType.simpleString()

    def remove(rows: pa.Table, passages: pa.Table) -> pa.Table:
        texts = rows["text"].combine_chunks()
        words = split_words(texts)
        gone = covered_words(words, passages["passage"].combine_chunks())
        stay = np.concatenate([[0], np.cumsum(~gone)])[words.first]
        kept = _joined(words.texts().filter(pa.array(~gone)), stay[:-1], stay[1:])
        n = np.diff(words.first)
        return pa.table({"doc_id": rows["id"], "n_words": n, "n_removed": n - np.diff(stay), "kept": kept})

    return (dealt.groupBy("shard").cogroup(passages.groupBy("shard"))
            .applyInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept string"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of 35 words that recur, and a digest of the rest."""
    rows = remove_recurring(read_table(spark, data_dir, "documents"), window=35)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
