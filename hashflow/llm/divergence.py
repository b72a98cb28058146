"""How the sources of each language differ in their words.

Only terms that enough documents of a language use are compared. They are found as an
iceberg query over byte prefixes: first the documents of short prefixes are counted and
rare ones discarded with everything below them, then the rest is extended, until whole
terms remain. A rare term is thus dropped early and never grouped by itself.

Documents are counted without keeping them apart. Each document's terms are sorted, and a
term carries how many prefix lengths it shares with the one before it. A prefix then counts
the document only where it first appears, so plain sums over all documents are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hashflow.llm.words import LETTERS, blocks, release_memory, slices, split_words
from hashflow.session import stored
from hashflow.sources.tables import read_table

#: A kept term occurs in so many documents of its language.
LEAST_DOCUMENTS = 3
#: Terms listed for each source.
TOP_TERMS = 200
#: Shares are stated in parts of this.
UNIT = 1_000_000_000
#: Bytes of the first prefixes; each level doubles them. A term ends with a zero byte, which no term holds.
FIRST_BYTES = 8
#: Bytes of text whose terms are counted together.
COUNTED_BYTES = 8 << 20
#: Shares, of a term in a source, that one task compares.
CELLS = 1 << 20
TERM_SCHEMA = "lang string, term binary, docs array<long>, uses array<struct<source: string, n: long>>"


def _document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each text's distinct terms as (text, place in the sorted list, occurrences), and that list."""
    parts = []
    for first, some in blocks(texts, LETTERS, COUNTED_BYTES):
        words = split_words(some)
        coded = words.texts().dictionary_encode()
        key = (first + np.repeat(np.arange(len(some)), np.diff(words.first))) * (len(coded.dictionary) + 1) + coded.indices.to_numpy()
        key, n = np.unique(key, return_counts=True)
        row, code = np.divmod(key, len(coded.dictionary) + 1)
        parts.append(pa.table({"row": row, "term": coded.dictionary.take(pa.array(code)), "n": n}))
    if not parts:
        return *(np.zeros(0, np.int64),) * 3, pa.array([], pa.large_binary())
    every = pa.concat_tables(parts)
    if len(parts) > 1:  # a long text may come in several blocks
        every = every.group_by(["row", "term"]).aggregate([("n", "sum")]).rename_columns(["row", "term", "n"])
    coded = every["term"].combine_chunks().dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    place = np.empty(len(order), np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    row, place, n = every["row"].to_numpy(), place[coded.indices.to_numpy()], every["n"].to_numpy()
    by = np.lexsort([place, row])
    return row[by], place[by], n[by], coded.dictionary.take(order).cast(pa.large_binary())


def _shared_levels(row: np.ndarray, place: np.ndarray, terms: pa.Array) -> np.ndarray:
    """At how many prefix lengths each term equals the one before it in the same text."""
    ended = pc.binary_join_element_wise(terms, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\0", pa.large_binary()))
    together = row[1:] == row[:-1]
    shared, length = np.zeros(len(row), np.int64), FIRST_BYTES
    while len(terms) > 1:
        prefix = pc.binary_slice(ended, 0, length)
        new = pc.not_equal(prefix[1:], prefix[:-1]).to_numpy(zero_copy_only=False)
        if new.all():
            break
        group = np.concatenate([[0], np.cumsum(new)])[place]
        shared[1:] += together & (group[1:] == group[:-1])
        length *= 2
    return shared


def term_counts(docs: DataFrame) -> DataFrame:
    """The terms of each language, summed over some thousand documents at a time.

    ``docs`` has lang, source and text, none null. ``docs[k]`` of the result says in how many
    documents the term is the first with its prefix of the k-th length (longer ones: the last
    entry); ``uses`` says how often each source holds the term.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNTED_BYTES):
                row, place, n, terms = _document_terms(part.column(2))
                if len(row):
                    yield _summed(part, row, place, n, terms)
        release_memory()

    return docs.select("lang", "source", "text").mapInArrow(count, TERM_SCHEMA)


def _summed(part: pa.RecordBatch, row: np.ndarray, place: np.ndarray, n: np.ndarray, terms: pa.Array) -> pa.RecordBatch:
    shared = _shared_levels(row, place, terms)
    levels = int(shared.max()) + 1
    lang, source = (part.column(i).dictionary_encode() for i in (0, 1))
    key = lang.indices.to_numpy().astype(np.int64)[row] * len(terms) + place
    use, at = np.unique(key * len(source.dictionary) + source.indices.to_numpy()[row], return_inverse=True)
    key, use = np.divmod(use, len(source.dictionary))
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    group = np.repeat(np.arange(len(first)), np.diff(np.concatenate([first, [len(key)]])))
    docs = np.bincount(group[at] * levels + shared, minlength=len(first) * levels).reshape(-1, levels).cumsum(axis=1)
    uses = pa.StructArray.from_arrays([source.dictionary.take(pa.array(use)), pa.array(np.bincount(at, weights=n).astype(np.int64))],
                                      names=["source", "n"])
    return pa.RecordBatch.from_arrays([
        lang.dictionary.take(pa.array(key[first] // len(terms))), terms.take(pa.array(key[first] % len(terms))).cast(pa.binary()),
        pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1) * levels, pa.int32()), pa.array(docs.ravel())),
        pa.ListArray.from_arrays(pa.array(np.append(first, len(key)), pa.int32()), uses)], names=["lang", "term", "docs", "uses"])


def frequent_terms(counts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(lang, term) of all terms in :func:`term_counts` that enough documents of the language hold."""

    def prefix(length: int) -> Column:
        return F.substring(F.concat("term", F.lit(b"\0")), 1, length).alias("prefix")

    length, level, whole, before = FIRST_BYTES, 0, [], None
    while before is None or not before.isEmpty():
        rows = counts.select("lang", "term", F.element_at("docs", F.least(F.size("docs"), F.lit(level + 1))).alias("docs"))
        if before is not None:  # goes on only below the prefixes that were kept
            rows = (rows.where(F.octet_length("term") >= length // 2).withColumn("prefix", prefix(length // 2))
                    .join(before, ["lang", "prefix"], "left_semi"))
        kept = stored(rows.groupBy("lang", prefix(length)).agg(F.sum("docs").alias("docs"))
                      .where(F.col("docs") >= least_documents).select("lang", "prefix"), "kept-prefixes")
        ended = F.substring("prefix", F.octet_length("prefix"), F.lit(1)) == F.lit(b"\0")
        whole.append(kept.where(ended).select("lang", F.substring("prefix", F.lit(1), F.octet_length("prefix") - 1).alias("term")))
        before, length, level = kept.where(~ended), length * 2, level + 1
    return reduce(DataFrame.unionByName, whole)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """One more than the share of ``count``, smoothed by one occurrence of every kept term, in parts of UNIT."""
    return F.expr("1") + F.call_function("div", (count + 1).cast("decimal(19,0)") * F.lit(UNIT).cast("decimal(10,0)"),
                                         (total + terms).cast("decimal(19,0)"))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _compare(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """The summed gaps of every source to every other over one block of a language's terms."""
    names, base = sources["name"].combine_chunks(), sources["base"].to_numpy()
    term = shares["term"].combine_chunks().dictionary_encode()
    p = np.repeat(base[:, None], len(term.dictionary), axis=1)
    p[pc.index_in(shares["source"].combine_chunks(), names).to_numpy(), term.indices.to_numpy()] = shares["p"].to_numpy()
    value = np.stack([((own - p) ** 2 // p).sum(axis=1) for own in p])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(sources["of"][0], len(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": value[one, other]})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of each language differs from the others, and by which terms.

    Terms are runs of letters, A to Z in lower case. Rows of part ``pair`` give the squared
    relative gap to every other source of the language (``item``), summed over its kept terms;
    those of part ``term`` the ``top`` terms that the source uses more than its language does.
    ``rank`` orders them by value, then item. Null language, source and text count as empty;
    repeated rows count each time; a source without terms is compared as well. Other columns
    are not read. An empty table gives no rows.
    """
    rows = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = stored(term_counts(rows), "term-counts")
    used = stored(counts.join(frequent_terms(counts, least_documents), ["lang", "term"], "left_semi")
                  .select("lang", "term", F.inline("uses")).groupBy("lang", "source", "term").agg(F.sum("n").alias("count")), "source-terms")
    by_term = stored(used.groupBy("lang", "term").agg(F.sum("count").alias("all")), "language-terms")
    langs = by_term.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    none = F.lit(0).cast("long")
    # One row per language and source that occur together.
    groups = stored(
        rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")),
                F.count("*").over(Window.partitionBy("lang")).alias("sources")), "sources")
    # A language without kept terms has no shares; its sources do not differ.
    groups = groups.withColumn("base", F.when(F.col("terms") > 0, _share(none, F.col("total"), F.col("terms"))).otherwise(1))
    blocks_ = F.floor(F.col("terms") * F.col("sources") / CELLS) + 1
    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "count", "lang_total", "terms", _share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        F.pmod(F.xxhash64("term"), blocks_).alias("block"))
    every = groups.select(F.col("lang").alias("of"), F.col("source").alias("name"), "base",
                          F.explode(F.sequence(F.lit(0).cast("long"), blocks_ - 1)).alias("part"))
    pairs = (shares.select("lang", "block", "source", "term", "p").groupBy("lang", "block")
             .cogroup(every.groupBy("of", "part")).applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    typical = by_term.join(langs, "lang").select("lang", "term", _share(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q"))
    terms = (shares.join(typical, ["lang", "term"]).where("p > q")
             .select("lang", "source", F.col("term").cast("string").alias("item"), _gap(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair"))
            .unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(read_table(spark, data_dir, "documents").select("lang", "source", "text"))
