"""The source audit against a plain Python statement of it."""

import random
import re
from collections import Counter, defaultdict

import pytest

from hashflow.llm import divergence


def plain_divergence(rows, least=3, top=200):
    """(lang, source, part, item, value, rank) for rows of (lang, source, text)."""
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((x or "" for x in row) for row in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        used[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        sources = {s: shares(c) for (of, s), c in used.items() if of == lang}
        whole = shares(sum((c for (of, _), c in used.items() if of == lang), Counter()))
        for s, p in sources.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in sources.items() if o != s]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if used[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                        if part == "pair" or rank <= top]
    return sorted(out)


def found(docs, **options):
    return sorted(map(tuple, divergence.source_divergence(docs, **options).collect()))


def test_audit_equals_the_plain_statement(docs, rows):
    assert found(docs) == plain_divergence([(r[2], r[3], r[1]) for r in rows])


@pytest.mark.parametrize("cells", [1 << 20, 50])
def test_terms_with_common_beginnings(spark, cells, monkeypatch):
    """Terms that are prefixes of others, in other scripts and longer than several levels; few and many blocks."""
    monkeypatch.setattr(divergence, "CELLS", cells)
    rng = random.Random(1)
    stems = ["a", "ab", "abcd", "abcde", "abcdefgh", "abcdefghi", "é", "日本", "日本語の文字", "Ω" * 40, "x" * 200, "x" * 199]
    terms = stems + [s + e for s in stems for e in ("a", "b", "zz", "é")]
    made = [(rng.choice(["en", "", None]), rng.choice(["s", "t", "u", None]), " ".join(rng.choices(terms, k=rng.randint(0, 12))))
            for _ in range(90)]
    made += [("xx", "only", "rare words here"), ("yy", "a", None), ("yy", "b", "")]
    docs = spark.createDataFrame(made, "lang string, source string, text string").repartition(3)
    assert found(docs, least_documents=4, top=5) == plain_divergence(made, 4, 5)


def test_no_documents(no_docs):
    assert found(no_docs) == []
