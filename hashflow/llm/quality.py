"""A quality classifier for texts: ordinal regression on graded ratings.

Ratings are ordered grades. One shared set of weights over hashed text features gives a
text's score; ordered thresholds on the score give the probability of each grade
(cumulative-link model). The expected grade ranks texts, the probability of the top
grade selects them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.llm.words import BYTE_VALUES, letters_only, mixed, release_memory, slices, span_hashes, split_words, text_bytes
from hashflow.sources.tables import read_table

#: Hashed word features; the measures of a text's form follow after them.
BUCKETS = 1 << 18
LEVELS = 16
#: Bytes of a word that count as its stem.
PREFIX = 4
#: Step size of the fit.
RATE = 0.2
#: Labelled documents the model is fitted on at most, drawn by the hash of their id.
SAMPLE_ROWS = 20_000
#: A feature must occur in so many fitted documents to get a weight.
LEAST_DOCUMENTS = 3
#: How often those exceed some grade must differ from all by so many standard deviations, and standard errors.
LEAST_EFFECT, LEAST_ERRORS = 0.7, 3.0
#: Occurrences of features summed at once: bounds the memory of the fit.
BLOCK = 1 << 20
RESULT = "struct<expected_grade: double, top_probability: double>"


class QualityModel(NamedTuple):
    """Weights of all features and the rising thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray


def _measures(column: pa.Array) -> np.ndarray:
    """Measures of form, each from 0 to 1, a row per text.

    Shares of capitals, digits and symbols among the bytes, of words that end in a
    symbol other than a stop, of words that repeat the one before, and of words already seen.
    """
    words = split_words(column)
    data, offsets = text_bytes(column)
    size = np.maximum(np.diff(offsets), 1)

    def share(of: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(of)])[offsets]) / size

    capital = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    symbol = (data > 32) & (data < 127) & ~capital & ~digit & ~((data >= 97) & (data <= 122))
    hashes = span_hashes(BYTE_VALUES[words.data], words.start, words.end)
    n = np.maximum(np.diff(words.first), 1)
    doc = np.repeat(np.arange(len(column)), np.diff(words.first))

    def words_share(of: np.ndarray) -> np.ndarray:
        return np.bincount(doc, weights=of, minlength=len(column)) / n

    last = data[words.end - 1] if len(words.end) else data[:0]
    odd_end = symbol[words.end - 1] & ~np.isin(last, np.frombuffer(b".,;:?", np.uint8)) if len(last) else np.zeros(0, bool)
    same = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])])[: len(hashes)]
    seen = np.ones(len(hashes), bool)
    seen[np.unique(hashes ^ mixed(doc), return_index=True)[1]] = False
    return np.stack([share(capital), share(digit), share(symbol), words_share(odd_end), words_share(same), words_share(seen)], axis=1)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, one text after another, and where each text's begin.

    Words count in lower case and without digits and symbols, once per text, and so do
    the first PREFIX bytes of longer ones, which are alike in inflected forms.
    """
    words = split_words(letters_only(column))
    values, row = BYTE_VALUES[words.data], np.repeat(np.arange(len(column)), np.diff(words.first))
    stems = words.end - words.start > PREFIX
    bucket = np.concatenate([span_hashes(values, words.start, words.end),
                             ~span_hashes(values, words.start[stems], words.start[stems] + PREFIX)]) % np.uint64(BUCKETS)
    row = np.concatenate([row, row[stems]])
    level = np.minimum((np.sqrt(_measures(column)) * LEVELS).astype(np.int64), LEVELS - 1)
    form = BUCKETS + np.arange(level.shape[1]) * LEVELS + level
    width = BUCKETS + LEVELS * level.shape[1]
    every = np.unique(np.concatenate([row * width + bucket.astype(np.int64), (np.arange(len(column))[:, None] * width + form).ravel()]))
    return every % width, np.searchsorted(every // width, np.arange(len(column) + 1))


WIDTH = BUCKETS + LEVELS * 6


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _sums(found: np.ndarray, row: np.ndarray, of: np.ndarray) -> np.ndarray:
    """For each feature, the sum of ``of`` over the texts that have it."""
    total = np.zeros(WIDTH)
    for at in range(0, len(found), BLOCK):
        total += np.bincount(found[at: at + BLOCK], weights=of[row[at: at + BLOCK]], minlength=WIDTH)
    return total


def fit(found: np.ndarray, first: np.ndarray, grades: np.ndarray, steps: int = 1500, penalty: float = 1e-5) -> QualityModel:
    """Maximum likelihood of the grades under the cumulative-link model, with squared weights penalised.

    Adam on the full sample; thresholds stay ordered because their gaps are fitted as logarithms.
    """
    row = np.repeat(np.arange(len(grades), dtype=np.int32), np.diff(first))
    n = _sums(found, row, np.ones(len(grades)))
    top = max(int(grades.max()), 1) if len(grades) else 1
    least = np.maximum(LEAST_EFFECT, LEAST_ERRORS / np.sqrt(np.maximum(n, 1)))
    telling = np.zeros(WIDTH, bool)
    for grade in range(top):
        above = (grades > grade).astype(float)
        apart = np.abs(_sums(found, row, above - above.mean())) / np.maximum(n, 1)
        telling |= apart > least * above.std()
    use = np.flatnonzero((n >= LEAST_DOCUMENTS) & telling)
    place = np.full(WIDTH, -1)
    place[use] = np.arange(len(use))
    held = (place >= 0)[found]
    row, col = row[held], place[found[held]]
    theta = np.zeros(len(use) + top)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, raw = theta[: len(use)], theta[len(use):]
        gaps = np.exp(raw[1:])
        limits = np.concatenate([[-np.inf], raw[0] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, weights=weights[col], minlength=len(grades))
        upper, lower = _sigmoid(limits[grades + 1] - score), _sigmoid(limits[grades] - score)
        chance = np.maximum(upper - lower, 1e-12)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = (up - down) / len(grades)
        by_limit = np.bincount(grades + 1, weights=-up, minlength=top + 2) + np.bincount(grades, weights=down, minlength=top + 2)
        by_limit = by_limit[1: top + 1] / len(grades)
        behind = np.cumsum(by_limit[::-1])[::-1]
        grad = np.concatenate([np.bincount(col, weights=slope[row], minlength=len(use)) + penalty * weights,
                               behind[:1], behind[1:] * gaps])
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(WIDTH, np.float32)
    weights[use] = theta[: len(use)]
    return QualityModel(weights, theta[len(use)] + np.concatenate([[0], np.cumsum(np.exp(theta[len(use) + 1:]))]))


def learn_quality(docs: DataFrame, ratings: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  grade: str = "grade", sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit the model on at most ``sample_rows`` rated documents; none if nothing is rated.

    ``ratings`` has a document id and a grade from 0 up. Only the sample's features reach
    the driver.
    """
    sample = (ratings.where(F.col(doc_id).isNotNull() & F.col(grade).isNotNull())
              .groupBy(F.col(doc_id).alias("id")).agg(F.min(grade).cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def of(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            found, first = features(part.column(0))
            out.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found, pa.int32())))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    texts = docs.select(docs[doc_id].alias("of"), docs[text].alias("text"))
    rows = (texts.join(F.broadcast(sample), F.col("of") == F.col("id"))
            .select("id", "grade", F.arrow_udf(of, "array<int>")("text").alias("found")).toArrow().sort_by("id"))
    if not rows.num_rows:
        return None
    found = rows["found"].combine_chunks()
    return fit(found.flatten().to_numpy(), np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())]),
               rows["grade"].to_numpy().astype(np.int64))


def rate(model: QualityModel | None, text: Column) -> Column:
    """A text's expected grade and the probability of the top grade, as a struct.

    A null text is rated as an empty one. Without a model both are null.
    """

    def rates(texts: pa.Array) -> pa.Array:
        expected, top = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            found, first = features(part.column(0))
            score = np.diff(np.concatenate([[0], np.cumsum(model.weights[found], dtype=np.float64)])[first])
            above = _sigmoid(score[:, None] - model.thresholds)
            expected.append(above.sum(1))
            top.append(above[:, -1])
        both = [pa.array(np.concatenate(x) if x else [], pa.float64()) for x in (expected, top)]
        release_memory()
        return pa.StructArray.from_arrays(both, names=["expected_grade", "top_probability"])

    return F.arrow_udf(rates, RESULT)(text) if model else F.lit(None).cast(RESULT)


def graded(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 junk, 1 well written but toxic, 2 well written and clean."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2).alias("grade"))


def rated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with struct ``rating``; the model is fitted on those that ``labels`` covers."""
    model = learn_quality(docs, graded(read_table(spark, data_dir, "labels")))
    return docs.withColumn("rating", rate(model, docs.text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of the top grade and selection of every document."""
    rated = rated_documents(spark, read_table(spark, data_dir, "documents").select("doc_id", "text"), data_dir)
    return rated.select("doc_id", "rating.expected_grade", "rating.top_probability",
                        (F.col("rating.top_probability") >= 0.5).alias("kept"))
