"""Drawing documents that look like a target: importance resampling with a distributed radix sort.

Words and word pairs fall into buckets by their checksum. How much more often the target has
a bucket than the corpus is that bucket's gain; a document's weight is the mean gain of its
features. Noise from the document's id is added, so that the highest scores are a random draw
in which likely documents are favoured. One array of gains scores all documents.

The order of all scores comes from a radix sort over the digits of (score, id), least
significant first. In each pass the digits of every chunk of rows are counted, sums of the
counts give each chunk the places where its rows go, and the rows move there.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.llm.words import Words, blocks, split_words
from hashflow.session import stored
from hashflow.sources.tables import read_table

#: A to Z in lower case, a blank for other ASCII than letters and digits; bytes of non-ASCII characters stay.
WORD_BYTES = np.array([b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: Bits of a sort key handled in one pass, and of the number of rows that one task places at once.
DIGIT_BITS, CHUNK_BITS = 12, 15
#: Words of up to so many bytes are checked by table.
TABLE_BYTES = 32


def _zeros(n: int, start: int = 0) -> int:
    return zlib.crc32(bytes(n), start)


#: What a byte adds to the checksum of a word that ends 0, 1, 2, ... bytes after it.
BYTE_PART = np.array([[zlib.crc32(bytes([b]) + bytes(n)) ^ _zeros(n + 1) for b in range(256)] for n in range(TABLE_BYTES)], np.uint32)
#: What each byte of a text's checksum adds to that of the text followed by 0, 1, 2, ... more bytes.
PREFIX_PART = np.array([[[_zeros(n, b << 8 * k) ^ _zeros(n) for b in range(256)] for k in range(4)] for n in range(TABLE_BYTES + 1)], np.uint32)
EMPTY_PART = np.array([_zeros(n) for n in range(TABLE_BYTES + 1)], np.uint32)


def word_checksums(words: Words) -> np.ndarray:
    """The CRC-32 of every word's bytes."""
    length = words.end - words.start
    if not len(length):
        return np.zeros(0, np.uint32)
    first = np.cumsum(length) - length
    place = np.arange(first[-1] + length[-1]) + np.repeat(words.start - first, length)
    behind = np.minimum(np.repeat(words.end, length) - 1 - place, TABLE_BYTES - 1)
    sums = np.bitwise_xor.reduceat(BYTE_PART[behind, words.data[place]], first) ^ EMPTY_PART[np.minimum(length, TABLE_BYTES)]
    for i in np.flatnonzero(length > TABLE_BYTES):
        sums[i] = zlib.crc32(words.data[words.start[i]: words.end[i]])
    return sums


def _followed(sums: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """What texts with checksums ``sums`` add to that of the text followed by ``length`` more bytes."""
    out = np.zeros(len(sums), np.uint32)
    for k in range(4):
        out ^= PREFIX_PART[length, k, (sums >> np.uint32(8 * k)) & np.uint32(255)]
    return out


def pair_checksums(before: np.ndarray, words: Words, at: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The CRC-32 of a word with checksum ``before``, a blank and word ``at``, for each of these."""
    length = (words.end - words.start)[at]
    spaced = _followed(before, 1) ^ np.uint32(zlib.crc32(b" "))
    both = _followed(spaced, np.minimum(length, TABLE_BYTES)) ^ sums[at]
    for i in np.flatnonzero(length > TABLE_BYTES):
        both[i] = zlib.crc32(words.data[words.start[at[i]]: words.end[at[i]]], int(spaced[i]))
    return both


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of features: the number of the text each one is in, and its bucket."""
    row_before, sum_before = -1, 0
    for first, texts in blocks(column, WORD_BYTES):
        words = split_words(texts)
        row, sums = first + np.repeat(np.arange(len(texts)), np.diff(words.first)), word_checksums(words)
        if not len(row):
            continue
        second = np.flatnonzero(row == np.concatenate([[row_before], row[:-1]]))
        before = np.concatenate([np.array([sum_before], np.uint32), sums[:-1]])[second]
        both = pair_checksums(before, words, second, sums)
        yield np.concatenate([row, row[second]]), np.concatenate([sums, both]) % np.uint32(BUCKETS)
        row_before, sum_before = int(row[-1]), int(sums[-1])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of a one-column table of texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, bucket in features(batch.column(0)):
                total += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(total)], names=["bucket", "n"])

    found = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its share in the target to that in the corpus, in thousandths."""
    all_, wanted = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_ / ((s + 1.0) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Standard Gumbel noise in thousandths, the same for the same seed and id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score) of each row of ``docs``, a table of ids and texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, bucket in features(batch.column(1)):
                at, width = int(row[0]), int(row.max()) - int(row[0]) + 1
                n[at: at + width] += np.bincount(row - at, minlength=width)
                total[at: at + width] += np.bincount(row - at, weights=gains[bucket], minlength=width).astype(np.int64)
            weight = total // np.maximum(n, 1)
            drawn = np.array([noise(seed, i) for i in batch.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(weight), pa.array(weight + drawn)],
                                             names=["doc_id", "n_features", "weight", "score"])

    return docs.mapInArrow(score, "doc_id long, n_features long, weight long, score long")


def radix_sort(rows: DataFrame, digits: list[Column]) -> DataFrame:
    """``rows`` with ``place``, from 0 up, in the order of ``digits``, the least significant first.

    ``rows`` must be a stored table whose ``place`` differs in every row; equal rows keep its order.
    """

    def move(chunk: pa.Table, starts: pa.Table) -> pa.Table:
        order = np.lexsort([chunk["place"].to_numpy(), chunk["digit"].to_numpy()])
        digit = chunk["digit"].to_numpy()[order]
        starts = starts.sort_by("of")
        start = starts["start"].to_numpy()[np.searchsorted(starts["of"].to_numpy(), digit)]
        place = start + np.arange(len(digit)) - np.searchsorted(digit, digit)
        chunk = chunk.take(pa.array(order)).drop_columns(["chunk", "digit"])
        return chunk.set_column(chunk.column_names.index("place"), "place", pa.array(place))

    for digit in digits:
        keyed = rows.select("*", F.shiftright("place", CHUNK_BITS).alias("chunk"), digit.cast("int").alias("digit"))
        counts = keyed.groupBy("digit", "chunk").agg(F.count("*").alias("n"))
        totals = counts.groupBy("digit").agg(F.sum("n").alias("all"))  # one row per value of a digit
        below = totals.select("digit", (F.sum("all").over(Window.orderBy("digit")) - F.col("all")).alias("below"))
        inside = F.sum("n").over(Window.partitionBy("digit").orderBy("chunk")) - F.col("n")
        starts = counts.join(below, "digit").select(
            F.col("digit").alias("of"), F.col("chunk").alias("within"), (F.col("below") + inside).alias("start"))
        moved = keyed.groupBy("chunk").cogroup(starts.groupBy("within")).applyInArrow(move, rows.schema)
        rows = stored(moved, "radix-pass")
    return rows


def _digits(number: Column, bits: int) -> list[Column]:
    return [F.shiftrightunsigned(number, at).bitwiseAND((1 << DIGIT_BITS) - 1) for at in range(0, bits, DIGIT_BITS)]


def importance_sample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Each document's n_features, weight, score and rank: 1, 2, 3, ... if it is drawn, else null.

    Of the documents with at least ``least_words`` words, ``percent`` per cent are drawn, those
    with the highest scores; of equal scores the smaller id goes first, and rows that repeat an
    id have places of their own. ``target`` is a one-column table of texts. A null or empty text
    has no features and weight 0; a null id counts as the smallest. Only id and text are read,
    so other columns cannot clash. An empty corpus gives no rows; an empty target draws by
    what is rare in the corpus.
    """
    texts = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text")), bucket_counts(target))
    rows = stored(scored(texts, gains, seed).withColumn("place", F.monotonically_increasing_id()), "importance-scores")
    enough = F.col("n_features") >= 2 * least_words - 1
    id_key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    n, low_id, high_id, low, high = rows.where(enough).agg(
        F.count("*"), F.min(id_key), F.max(id_key), F.min("score"), F.max("score")).first()
    if n:
        # Ids agree in all bits before the first in which the smallest and the greatest differ.
        id_bits = (low_id ^ high_id).bit_length() if (low_id < 0) == (high_id < 0) else 64
        flipped = id_key.bitwiseXOR(F.lit(-(1 << 63)))
        digits = _digits(flipped, id_bits) + _digits(F.lit(high) - F.col("score"), (high - low).bit_length())
        placed = radix_sort(rows.where(enough), digits)
    else:
        placed = rows.limit(0)
    rank = F.when(F.col("place") < n * percent // 100, F.col("place") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return placed.select(*columns, rank.alias("rank")).unionByName(
        rows.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents, drawn to resemble the benchmark texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return importance_sample(docs, read_table(spark, data_dir, "benchmark").select("text"))
