"""Counts and exact bounds against plain Python, and what the rules do with good and bad documents."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from hashflow.llm import rules

COUNTS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def plain_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i: i + 8]), []).append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


@pytest.fixture(scope="module")
def odd_texts(rows):
    rng = random.Random(5)
    few = ["a b", "c d e\n", " \n", "a b\n", "é# ü|", "日本 x\n"]
    texts = ["".join(rng.choices(few, k=rng.randint(0, 60))) for _ in range(60)]
    texts += [" ".join("abcdefgh"), " ".join("abcdefgh" * 2), " ".join("abcdefghi" * 3), " ".join("a" * 9)]
    return [r[:2] for r in rows] + [(1000 + i, t) for i, t in enumerate(texts)]


def test_counts_equal_the_plain_statement(spark, odd_texts):
    docs = spark.createDataFrame([(*r, None) for r in odd_texts], "doc_id long, text string, stratum string").repartition(3)
    assert sorted(map(tuple, rules.measured(docs).select(*COUNTS).collect())) == sorted(plain_counts(*r) for r in odd_texts)


def test_binomial_tail_is_exact(spark):
    cases = [(k, n) for n in (1, 5, 100, 3000, 200_000) for k in (0, 1, 3, n // 25) if k < n * 0.05]
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", rules.few_successes(F.col("k"), F.col("n"), 0.05).alias("p")).collect()
    for k, n, p in rows:
        logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.05) + (n - i) * math.log(0.95)
                for i in range(k + 1)]
        assert p == pytest.approx(sum(map(math.exp, logs)), rel=1e-6, abs=1e-300)


def judged(spark, n, strata):
    """Made-up documents: well written ones, and bad ones full of symbols or of a telling word, half of them labelled."""
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(500)]
    docs = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(25, 60))
        kind = rng.choice(["good", "good", "good", "symbols", "word"])
        if kind == "symbols":
            words = [w + "***" for w in words]
        elif kind == "word":
            words[3:6] = ["vileword"] * 3
        docs.append((i, " ".join(words), strata[i % len(strata)], kind))
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, kind string")
    labels = table.where("doc_id % 4 < 2").select("doc_id", F.expr("kind = 'good'").alias("good"))
    found = rules.checked(table, labels).join(table.select("doc_id", "kind"), "doc_id")
    return {(r.stratum, r.kind): r.kept for r in found.groupBy("stratum", "kind").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}


def test_bad_documents_go_and_good_ones_stay(spark):
    kept = judged(spark, 4000, ["en", None])
    for stratum in ("en", None):
        assert kept[stratum, "good"] >= 0.95
        assert kept[stratum, "symbols"] <= 0.05 and kept[stratum, "word"] <= 0.05


def test_nothing_is_rejected_without_proof(spark):
    assert set(judged(spark, 120, ["en"]).values()) == {1.0}


def test_no_documents_and_no_labels(spark, docs, rows, no_docs):
    labels = spark.createDataFrame([(1, None), (None, True)], "doc_id long, good boolean")
    assert rules.checked(no_docs, labels).count() == 0
    found = rules.checked(docs, labels).select("doc_id", "kept").collect()
    assert sorted(map(tuple, found)) == sorted((r[0], not plain_counts(*r[:2])[-1]) for r in rows)
