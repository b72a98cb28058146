"""Passages that recur, found from a sparse choice of suffixes.

A suffix of a document starts at a word and runs to the document's end. Sorting all
suffixes brings equal passages next to each other, but there are as many suffixes as
words. Here only those are retained that start at a minimiser: of every few neighbouring
starts, the one whose next words have the least hash. The text alone decides which, so
two copies of a passage retain the same suffixes of it.

1. *Sort and compare.* The retained suffixes are sorted by a hash of the words that every
   repeat must share with them, and compared with their neighbours. This order brings equal
   suffixes together; it is not that of the words.
2. *Extend.* Around each suffix that has an equal neighbour, all runs of the least length are
   counted by their hashes. The match reaches to the left and right as far as they recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.llm.words import Words, gram_hashes, slices, span_hashes, split_words, word_hashes
from hashflow.session import stored
from hashflow.sources.tables import read_table

#: Words whose hash chooses the minimisers.
SEED_WORDS = 12
#: Bits of the filter of suffixes with an equal neighbour: 32 MB, whatever the corpus. Collisions only cost comparisons.
FILTER_BITS = 1 << 28


class Suffixes(NamedTuple):
    """The retained suffixes of some documents' words. Suffix i stands for the runs of
    ``window`` words that start at word ``low[i]`` to ``high[i]``."""

    hashes: np.ndarray
    key: np.ndarray
    low: np.ndarray
    high: np.ndarray


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` consecutive values stands, the first of equal ones."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        done += step
    return at


def retained_suffixes(words: Words, window: int) -> Suffixes:
    """The suffixes at minimisers, each keyed by the words that all its repeats share.

    A run of ``window`` words belongs to the minimiser among its first third of starts, so
    at least two thirds of the run follow there.
    """
    hashes, reach = word_hashes(words), max(1, window // 3)
    n, core = len(hashes) - window + 1, window - reach + 1
    if n <= 0:
        return Suffixes(hashes, hashes[:0], np.zeros(0, int), np.zeros(0, int))
    at = least_places(gram_hashes(hashes, min(SEED_WORDS, core)), reach)[:n]
    whole = np.repeat(words.first[1:], np.diff(words.first))[:n] - np.arange(n) >= window
    goes_on = whole[1:] & whole[:-1] & (at[1:] == at[:-1])
    low = np.flatnonzero(whole & ~np.concatenate([[False], goes_on]))
    high = np.flatnonzero(whole & ~np.concatenate([goes_on, [False]]))
    return Suffixes(hashes, span_hashes(hashes, at[low], at[low] + core), low, high)


def _same_as_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, the keys of those that equal the one before or stand for several."""
    last = np.zeros(0, np.int64)
    for batch in batches:
        keys, again = batch.column(0).to_numpy(), batch.column(1).to_numpy() > 1
        again[1:] |= keys[1:] == keys[:-1]
        again[:1] |= np.isin(keys[:1], last)
        last = keys[-1:] if len(keys) else last
        yield pa.RecordBatch.from_arrays([pa.array(keys[again])], names=["suffix"])


def repeated_suffixes(docs: DataFrame, window: int) -> np.ndarray:
    """The bits of all retained suffixes that have an equal neighbour in sorted order, as 64-bit words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                key, n = np.unique(retained_suffixes(split_words(part.column(0)), window).key.view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n, pa.int64())], names=["suffix", "n"])

    in_order = docs.select("text").mapInArrow(find, "suffix long, n long").repartition("suffix").sortWithinPartitions("suffix")
    bit = F.col("suffix").bitwiseAND(FILTER_BITS - 1)
    rows = (in_order.mapInArrow(_same_as_neighbour, "suffix long").select(bit.alias("bit"))
            .groupBy(F.expr("cast(shiftright(bit, 6) as int)").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _surroundings(docs: DataFrame, bits: np.ndarray, window: int) -> DataFrame:
    """Each suffix that may recur, with the words around it: where they start, a hash of
    them all (``span``) and of each run of ``window`` words in them (``runs``)."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column(2))
                hashes, key, low, high = retained_suffixes(words, window)
                bit = key & np.uint64(FILTER_BITS - 1)
                maybe = known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) > 0
                low, high = low[maybe], high[maybe]
                row = np.searchsorted(words.first, low, side="right") - 1
                ends = np.cumsum(high - low + 1)
                place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(high + 1 - ends, high - low + 1)
                runs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                                pa.array(span_hashes(hashes, place, place + window).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row)), pa.array(low - words.first[row], pa.int64()),
                     pa.array(span_hashes(hashes, low, high + window).view(np.int64)), runs],
                    names=["id", "text_key", "start", "span", "runs"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_key", "text").mapInArrow(find, f"id {kind}, text_key long, start long, span long, runs array<long>")


def recurring_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """(doc_id, first_word, end_word) of every passage of ``docs`` that recurs.

    A word recurs if it lies in a run of ``window`` words whose sequence also starts
    anywhere else, in the same document too. A passage is a longest row of such words; it
    starts at word ``first_word``, counted from 0, and ends before word ``end_word``.
    Documents without any have no rows, and so have null, empty and short texts. Rows that
    repeat id and text are copies of each other and share their passages; other columns
    are ignored.
    """
    rows = docs.select(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("text_key"), docs[text].alias("text"))
    found = stored(_surroundings(rows, repeated_suffixes(rows, window), window), "suffixes")
    spans = stored(found.groupBy("span").agg(F.count("*").alias("n"), F.first("runs").alias("runs")), "suffix-spans")
    # Stored apart from the join below, so that its large groups can be split.
    recur = stored(spans.select("n", F.explode("runs").alias("run")).groupBy("run").agg(F.sum("n").alias("n"))
                   .where("n > 1").select("run"), "recurring-runs")
    # Runs around one suffix start within a third of their length, so what they cover has no gap.
    partly = (spans.where("n = 1").select("span", F.posexplode("runs").alias("place", "run")).join(recur, "run")
              .groupBy("span").agg(F.min("place").alias("low"), F.max("place").alias("high")))
    whole = spans.where("n > 1").select("span", F.lit(0).alias("low"), (F.size("runs") - 1).alias("high"))
    extent = stored(partly.unionByName(whole), "suffix-extents")
    covered = found.select("id", "text_key", "start", "span").join(extent, "span").select(
        "id", "text_key", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + window).alias("high"))
    in_text = Window.partitionBy("id", "text_key").orderBy("low", "high")
    reached = F.max("high").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    parts = covered.withColumn("new", F.coalesce(F.col("low") > reached, F.lit(True)).cast("int"))
    return (parts.withColumn("passage", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("id", "text_key", "passage").agg(F.min("low").alias("first_word"), F.max("high").alias("end_word"))
            .select(F.col("id").alias("doc_id"), "first_word", "end_word"))


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passages of 50 words or more that recur."""
    return recurring_spans(read_table(spark, data_dir, "documents"))
