import random

import pytest
from pyspark import cloudpickle

import hashflow

cloudpickle.register_pickle_by_value(hashflow)

SCHEMA = "doc_id long, text string, lang string, source string, digest string, id string, shard string"


@pytest.fixture(scope="session")
def rows():
    """Made-up documents: nulls, empty and very long texts, copies, near copies, shared passages and odd spaces."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(1, 8))) for _ in range(3000)]

    def words(n):
        return rng.choices(vocabulary, k=n)

    texts = [None, "", "  \n\t ", "one", "One two", "é ü 日本 , . !", "a b c  d\x0be\r\n f", "x " * 300, None, ""]
    texts += [" ".join(words(rng.randint(5, 300))) for _ in range(150)]
    texts += [" ".join(words(30_000))]
    shared = words(60)
    texts += [" ".join(words(40) + shared + words(rng.randint(0, 40))) for _ in range(30)]
    first = words(200)
    for _ in range(40):
        copy = list(first)
        copy[rng.randrange(200)] = "edited"
        texts.append(" ".join(copy))
    texts += [texts[20], texts[20].upper(), texts[20]] * 4
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]), "x", "y", "z")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
