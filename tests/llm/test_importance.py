"""The importance draw against a plain Python statement of it."""

import hashlib
import math
import re
import zlib

import pytest

from hashflow.llm import importance


def bags(texts):
    for text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield words, [zlib.crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_draw(rows, target, percent=25, least_words=20, seed=7):
    """(doc_id, n_features, weight, score, rank) of every (doc_id, text)."""
    counts = []
    for texts in ([t for _, t in rows], target):
        n = [0] * 10_000
        for _, found in bags(texts):
            for b in found:
                n[b] += 1
        counts.append(n)
    (s, t), (all_s, all_t) = counts, map(sum, counts)
    gain = [math.floor(1000 * math.log((b + 1) * (all_s + 10_000) / ((a + 1) * (all_t + 10_000)))) for a, b in zip(s, t)]
    out, long_enough = [], []
    for (doc_id, _), (words, found) in zip(rows, bags([x for _, x in rows])):
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found) // max(len(found), 1)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if len(words) >= least_words:
            long_enough.append(out[-1])
    long_enough.sort(key=lambda r: (-r[3], -math.inf if r[0] is None else r[0]))
    for rank, row in enumerate(long_enough[: len(long_enough) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out), key=str)


TARGET = ["one two three é ü", None, "", "edited a b c d " * 30]


def drawn(spark, docs, target=TARGET, **options):
    table = spark.createDataFrame([(t,) for t in target], "text string")
    return sorted(map(tuple, importance.importance_sample(docs, table, **options).collect()), key=str)


def test_draw_equals_the_plain_statement(spark, docs, rows):
    assert drawn(spark, docs) == plain_draw([r[:2] for r in rows], TARGET)


def test_odd_ids_ties_and_small_chunks(spark, rows, monkeypatch):
    """Negative, huge, null and repeated ids; many chunks and digits."""
    monkeypatch.setattr(importance, "CHUNK_BITS", 3)
    monkeypatch.setattr(importance, "DIGIT_BITS", 5)
    ids = [None, -(1 << 63), (1 << 63) - 1, -5, 0, 3, 3, 3]
    made = [(ids[i] if i < len(ids) else i * 7 - 300, r[1]) for i, r in enumerate(rows[20:140])]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(4)
    assert drawn(spark, docs, percent=60, least_words=1) == plain_draw(made, TARGET, 60, 1)


def test_no_documents_and_no_target(spark, docs, rows, no_docs):
    assert drawn(spark, no_docs) == []
    assert drawn(spark, docs, []) == plain_draw([r[:2] for r in rows], [])


@pytest.mark.parametrize("most", [40, 1000])
def test_long_texts_are_read_in_blocks(rows, most, monkeypatch):
    """Blocks that cut texts give the features of whole texts."""
    import pyarrow as pa
    texts = [r[1] for r in rows[:60]] + ["x" * 100 + " é" * 90 + " y"]
    blocks = importance.blocks
    monkeypatch.setattr(importance, "blocks", lambda column, classes: blocks(column, classes, most))
    found = [[] for _ in texts]
    for row, bucket in importance.features(pa.array(texts)):
        for r, b in zip(row.tolist(), bucket.tolist()):
            found[r].append(b)
    assert [sorted(f) for f in found] == [sorted(b) for _, b in bags(texts)]
