"""Language identification that allows for texts in several languages.

Each language is a distribution of letter trigrams, counted over all labelled
documents. A document is a mixture: expectation-maximisation over its words finds the
share of each language, and a language joins the document's set only if it raises the
likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.llm.words import LETTERS, slices, text_bytes
from hashflow.sources.tables import read_table

GRAMS = 1 << 16
SMOOTHING = 0.5
ROUNDS = 20
#: Log-likelihood per language and logarithm of the words that one more language must bring.
PENALTY = 3.0
RESULT = "struct<language: string, score: double, languages: array<string>, shares: array<double>>"


class LanguageModel(NamedTuple):
    names: list[str]
    logs: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte the hashed trigram around it and whether it is a letter; and the rows' offsets."""
    data, offsets = text_bytes(texts)
    data = LETTERS[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    left = np.concatenate([[32], data[:-1]]).astype(np.uint32)
    right = np.concatenate([data[1:], [32]]).astype(np.uint32)
    left, right = left[: len(data)], right[-len(data):] if len(data) else right[:0]
    left[first[:-1]] = 32
    right[first[1:]] = 32
    gram = (left << np.uint32(16) | data.astype(np.uint32) << np.uint32(8) | right) * np.uint32(2654435761) >> np.uint32(16)
    return gram, data != 32, offsets


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count trigrams per language over all rows of ``docs`` that have a text and a language.

    The table of counts has at most GRAMS rows per language, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                gram, letter, offsets = _grams(part.column(1))
                coded = part.column(0).dictionary_encode()
                of = np.repeat(coded.indices.to_numpy(), np.diff(offsets))[letter]
                n = len(coded.dictionary)
                counts = np.bincount(of * GRAMS + gram[letter], minlength=n * GRAMS).reshape(n, GRAMS)
                for name, row in zip(coded.dictionary.to_pylist(), counts):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()),
                                              pa.array(row[at], pa.int64())], names=["lang", "gram", "n"])

    rows = (docs.where(docs[text].isNotNull() & docs[lang].isNotNull()).select(docs[lang].alias("lang"), docs[text].alias("text"))
            .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    counts = np.full((len(names), GRAMS), SMOOTHING)
    counts[np.searchsorted(names, rows["lang"]), rows["gram"]] += rows["n"]
    return LanguageModel(names, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def _mixture(likely: np.ndarray, doc: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each document by expectation-maximisation.

    ``likely`` has a row per word, relative to its best language; ``allowed`` says which
    languages each document may use.
    """
    n = np.diff(np.append(first, len(doc)))[:, None]
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likely * shares[doc]
        joint /= joint.sum(1, keepdims=True)
        shares = np.add.reduceat(joint, first) / n
    return shares, np.add.reduceat(np.log((likely * shares[doc]).sum(1)), first)


def _infer(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that have words, their language shares, and which languages were selected."""
    gram, letter, offsets = _grams(texts)
    edge = np.zeros(len(letter) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(letter & (~np.concatenate([[False], letter])[:-1] | edge[:-1]))
    row = np.searchsorted(offsets, start, side="right") - 1
    k = len(model.names)
    if not len(start):
        return row, np.zeros((0, k)), np.zeros((0, k), bool)
    logs = np.stack([np.add.reduceat(np.where(letter, table[gram], 0), start) for table in model.logs], axis=1)
    rows, first, doc = np.unique(row, return_index=True, return_inverse=True)
    single = np.add.reduceat(logs.astype(np.float64), first)
    best = logs.max(1, keepdims=True)
    likely = np.maximum(np.exp(logs - best), 1e-30).astype(np.float64)
    base = np.add.reduceat(best[:, 0].astype(np.float64), first)
    shares, value = _mixture(likely, doc, first, np.ones((len(rows), k)))
    order = np.argsort(-shares, axis=1, kind="stable")
    cost = PENALTY * np.log(np.diff(np.append(first, len(doc))) + 1.0)
    one = single.argmax(1)
    chosen = np.eye(k)[one]
    score = single[np.arange(len(rows)), one]
    found = chosen.copy()
    # No set beats all languages together by likelihood, so most documents need no further look.
    open_ = value + base - cost > score
    for size in range(2, k + 1):
        at = np.flatnonzero(open_)
        if not len(at):
            break
        words = open_[doc]
        allowed = np.zeros((len(at), k))
        np.put_along_axis(allowed, order[at, :size], 1.0, axis=1)
        lengths = np.diff(np.append(first, len(doc)))[at]
        own = np.repeat(np.arange(len(at)), lengths)
        part, gain = _mixture(likely[words], own, np.cumsum(lengths) - lengths, allowed)
        better = gain + base[at] - cost[at] * (size - 1) > score[at]
        score[at[better]] = (gain + base[at] - cost[at] * (size - 1))[better]
        chosen[at[better]], found[at[better]] = allowed[better], part[better]
    return rows, found, chosen > 0


def detect(model: LanguageModel, text: Column) -> Column:
    """The languages of a text, as struct: language, score (its share), languages, shares.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    def languages(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
            column = part.column(0)
            found = [{"language": "und", "score": 0.0, "languages": [], "shares": []}] * len(column)
            for row, shares, chosen in zip(*_infer(column, model)):
                order = [i for i in np.argsort(-shares, kind="stable") if chosen[i]]
                if any(c.isalpha() for c in column[int(row)].as_py()):
                    found[row] = {"language": model.names[order[0]], "score": min(1.0, float(shares[order[0]])),
                                  "languages": [model.names[i] for i in order], "shares": [float(shares[i]) for i in order]}
            out += found
        return pa.array(out, pa.struct([("language", pa.string()), ("score", pa.float64()),
                                        ("languages", pa.list_(pa.string())), ("shares", pa.list_(pa.float64()))]))

    if not model.names:
        return F.from_json(F.lit('{"language": "und", "score": 0.0, "languages": [], "shares": []}'), RESULT)
    return F.arrow_udf(languages, RESULT)(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; a quarter of the documents is kept out of the learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), detect(model, docs.text).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.languages"))
