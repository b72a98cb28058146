"""Finding benchmark items in documents, with up to a fifth of their words edited.

A random walk over the words of an item writes one word per step and moves on with
probability one half, as the word and the step decide (CGK embedding). Two similar
word sequences soon walk in step again after an edit, so edits become a few steps that
differ. Words sampled at a few steps are then likely equal: they form a key, and enough
walks with a key each find nearly every similar pair. What shares a key is confirmed by
its exact edit distance.

Only windows that hold enough of the benchmark's word pairs are embedded. Each edit
breaks two pairs at most, so that leaves out no window that could match.

Items of few words would resemble too much with an edit. They are searched for as they
stand, with digits and symbols, which may be all that arithmetic items consist of.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashflow.llm.words import (Words, gram_hashes, letters_only, mixed, release_memory, slices, span_hashes, split_words,
                                text_bytes, word_hashes)
from hashflow.sources.tables import read_table

#: Largest edit distance, as a share of an item's words.
EDITS = 0.2
#: Shorter items are found only without edits.
LEAST_WORDS = 8
#: Sampled steps of a key, the share of steps expected to agree at the largest distance, and the recall wanted.
SAMPLED, AGREE, RECALL = 3, 0.5, 0.99
WALKS = int(np.ceil(np.log(1 - RECALL) / np.log(1 - AGREE**SAMPLED)))
#: Windows that walk at once: few enough for the processor's cache.
WINDOWS = 4096
#: Items searched for at once; a larger benchmark is taken in several passes over the documents.
BLOCK_ITEMS = 20_000
#: What is a word of its own in short items, with or without blanks around it: a number with points or commas, a symbol, a character of a script without blanks.
APART = r"(\p{N}+(?:[.,]\p{N}+)+|[\p{P}\p{S}\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"


class Items(NamedTuple):
    """Benchmark items of one length class: ``least`` to ``most`` words."""

    least: int
    most: int
    ids: list
    words: list[np.ndarray]
    keys: dict[int, list[int]]


class ShortItems(NamedTuple):
    """Items under LEAST_WORDS words: their ids by the hash of all their words. ``begins``
    has, by a power of two, the hashes of so many first words and the lengths of these items."""

    ids: dict[int, list]
    begins: dict[int, tuple[np.ndarray, np.ndarray]]


def walk_keys(windows: np.ndarray, length: int) -> np.ndarray:
    """A key per window (row of word hashes) and walk, from ``length`` words of each."""
    out = np.empty((len(windows), WALKS), np.uint64)
    for low in range(0, len(windows), WINDOWS):
        part = np.ascontiguousarray(windows[low: low + WINDOWS])
        words, begin = part.ravel(), np.arange(len(part)) * part.shape[1]
        last, rng = begin + part.shape[1] - 1, np.random.default_rng(length)
        for walk in range(WALKS):
            sampled = set(rng.choice(2 * length, SAMPLED, replace=False).tolist())
            coins = rng.integers(0, 2**63, 2 * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            at, key = begin.copy(), np.full(len(part), walk, np.uint64)
            for step in range(max(sampled) + 1):
                word = words[np.minimum(at, last)]
                if step in sampled:
                    key = mixed(key * np.uint64(31) + word)
                at += (word * coins[step] >> np.uint64(63)).view(np.int64)
            out[low: low + WINDOWS, walk] = key
    return out


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edits from an item's words to any stretch of ``text``, and where the stretch ends."""
    step = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.empty_like(row)
        best[0] = i
        best[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(best - step) + step
    end = int(row.argmin())
    return int(row[end]), end


def length_classes(ids: list, texts: list[str | None]) -> tuple[list[Items], np.ndarray]:
    """Items by length class, each with its keys, and all their word pairs."""
    words = split_words(letters_only(pa.array(texts, pa.string())))
    hashes = word_hashes(words)
    items = [(i, hashes[a:b]) for i, a, b in zip(ids, words.first[:-1], words.first[1:]) if b - a >= LEAST_WORDS]
    classes, least = [], LEAST_WORDS
    longest = max((len(w) for _, w in items), default=0)
    while least <= longest:
        most = int(least * 1.25)
        if own := [(i, w) for i, w in items if least <= len(w) <= most]:
            keys: dict[int, list[int]] = {}
            table = walk_keys(np.stack([w[:least] for _, w in own]), least)
            for at, row in enumerate(table):
                for key in row.tolist():
                    keys.setdefault(key, []).append(at)
            classes.append(Items(least, most, [i for i, _ in own], [w for _, w in own], keys))
        least = most + 1
    pairs = [gram_hashes(w, 2) for _, w in items]
    return classes, np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)


def _original_words(texts: pa.Array) -> Words:
    """The words in lower case with digits and symbols, cut as APART says."""
    return split_words(pc.replace_substring_regex(texts.cast(pa.large_string()), pattern=APART, replacement=r" \1 "), fold=True)


def short_items(ids: list, texts: list[str | None]) -> ShortItems:
    """The items that ``length_classes`` leaves out, but for those without any word or symbol."""
    column = pa.array(texts, pa.string())
    words = _original_words(column)
    hashes, first, length = word_hashes(words), words.first[:-1], np.diff(words.first)
    short = np.flatnonzero((np.diff(split_words(letters_only(column)).first) < LEAST_WORDS) & (length > 0))
    first, length = first[short], length[short]
    own: dict[int, list] = {}
    for at, key in zip(short.tolist(), span_hashes(hashes, first, first + length).tolist()):
        own.setdefault(key, []).append(ids[at])
    size = 1 << (np.frexp(length)[1].astype(np.int64) - 1)
    begin = span_hashes(hashes, first, first + size)
    return ShortItems(own, {n: (np.unique(begin[size == n]), np.unique(length[size == n])) for n in np.unique(size).tolist()})


def _short_matches(texts: pa.Array, items: ShortItems) -> Iterator[tuple]:
    """(row, item, 0, start, end) for each text and short item in it, at its first place."""
    words = _original_words(texts)
    hashes, end_of = word_hashes(words), np.repeat(words.first[1:], np.diff(words.first))
    starts, ends = [], []
    for size, (begin, lengths) in items.begins.items():
        at = np.flatnonzero(np.isin(gram_hashes(hashes, size), begin))
        starts.append(np.repeat(at, len(lengths)))
        ends.append((at[:, None] + lengths).ravel())
    start, end = np.concatenate(starts), np.concatenate(ends)
    fits = end <= end_of[start]
    start, end = start[fits], end[fits]
    key = span_hashes(hashes, start, end)
    held = np.isin(key, np.fromiter(items.ids, np.uint64, len(items.ids)))
    if not held.any():
        return
    start, end, key = start[held], end[held], key[held]
    row = np.searchsorted(words.first, start, side="right") - 1
    once = np.unique(np.stack([row.astype(np.uint64), key]), axis=1, return_index=True)[1]
    start, end, key, row = start[once], end[once], key[once], row[once]
    # Cutting words apart only adds blanks, so the other characters tell the place among the words of letters.
    letters = split_words(letters_only(texts))
    cut, whole = np.cumsum(words.data != 32), np.cumsum(text_bytes(texts)[0] != 32)
    low = np.searchsorted(whole[letters.end - 1], cut[words.start[start]]) - letters.first[row]
    high = np.searchsorted(whole[letters.start], cut[words.end[end - 1] - 1], side="right") - letters.first[row]
    for at, k, a, b in zip(row.tolist(), key.tolist(), low.tolist(), high.tolist()):
        yield from ((at, item, 0, a, b) for item in items.ids[k])


def _compare(hashes: np.ndarray, first: np.ndarray, end_of: np.ndarray, start: np.ndarray, c: Items, slack: int,
             best: dict[tuple[int, int], tuple[int, int, int]], tried: set) -> None:
    """Look the windows at ``start`` up and note in ``best`` each (row, item) with its nearest match so far."""
    reach = start[:, None] + np.arange(c.least)
    windows = np.where(reach < end_of[start][:, None], hashes[np.minimum(reach, len(hashes) - 1)], np.uint64(0))
    rows = np.searchsorted(first, start, side="right") - 1
    keys = walk_keys(windows, c.least)
    shared = np.isin(keys, np.fromiter(c.keys, np.uint64, len(c.keys)))
    for place in np.flatnonzero(shared.any(1)).tolist():
        at, row = int(start[place]), int(rows[place])
        for item in {i for key in keys[place][shared[place]].tolist() for i in c.keys[key]}:
            if best.get((row, item), (1,))[0] == 0:
                continue
            # Starts within the slack search the same stretch: one comparison serves them.
            if (row, item, at // (slack + 1)) in tried:
                continue
            tried.add((row, item, at // (slack + 1)))
            words = c.words[item]
            edits = int(len(words) * EDITS)
            low = max(int(first[row]), at - slack - edits)
            stretch = hashes[low: min(int(first[row + 1]), at + slack + len(words) + edits)]
            # Each word that the stretch lacks costs an edit.
            if np.isin(words, stretch, invert=True).sum() > edits:
                continue
            distance, end = edit_distance(words, stretch)
            if distance <= edits and distance < best.get((row, item), (edits + 1,))[0]:
                stop = low + end - int(first[row])
                best[row, item] = distance, max(0, stop - len(words)), stop


def _matches(hashes: np.ndarray, first: np.ndarray, classes: list[Items], pairs: np.ndarray) -> Iterator[tuple]:
    """(row, item, distance, start, end) for each document row and item found in it."""
    grams = gram_hashes(hashes, 2)
    known = np.zeros(len(hashes) + 1, np.int64)
    if len(grams):
        place = np.minimum(np.searchsorted(pairs, grams), len(pairs) - 1)
        np.cumsum(pairs[place] == grams, out=known[1: len(grams) + 1])
        known[len(grams) + 1:] = known[len(grams)]
    end_of = np.repeat(first[1:], np.diff(first))
    for c in classes:
        slack = int(c.most * EDITS)
        # A longer item may be allowed one edit more, and then keeps fewer pairs than a shorter one.
        least_held = min(n - 1 - 2 * int(n * EDITS) for n in map(len, c.words))
        start = np.arange(len(hashes))
        held = known[np.minimum(start + c.most + slack, end_of)] - known[start]
        # Windows begin at a known pair, or after it was edited away: then the next start serves.
        start = start[(held >= least_held) & (end_of - start >= c.least - slack)]
        if not len(start):
            continue
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        tried = set()
        while len(start):
            _compare(hashes, first, end_of, start[:WINDOWS], c, slack, best, tried)
            start = start[WINDOWS:]
            # A text that holds every item of the class word for word has nothing more to give.
            exact = Counter(row for (row, _), found in best.items() if found[0] == 0)
            if full := [first[row + 1] for row, n in exact.items() if n == len(c.ids)]:
                start = start[~np.isin(end_of[start], full)]
        yield from ((row, c.ids[item], *found) for (row, item), found in best.items())


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, distance, start, end) of every benchmark item found in a document.

    Words are compared in lower case without digits and symbols; ``start`` and ``end``
    count them. Items with under LEAST_WORDS such words are found only without edits,
    digits and symbols included; one without letters may lie between two words, and then
    ``start`` equals ``end``. Null or empty items and null texts match nothing; repeated
    rows are reported once each.
    """
    blocks = benchmark.count() // BLOCK_ITEMS + 1
    kinds = {c: docs.schema[doc_id].dataType if c == "doc_id" else benchmark.schema[item_id].dataType for c in ("doc_id", "item_id")}
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in kinds.items()) + ", distance int, start int, end int"
    found = None
    for block in range(blocks):
        items = (benchmark.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block)
                 .select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct().collect())
        ids, texts = [r.id for r in items], [r.text for r in items]
        classes, pairs = length_classes(ids, texts)

        def search(batches: Iterator[pa.RecordBatch], classes: list[Items] = classes, pairs: np.ndarray = pairs,
                   short: ShortItems = short_items(ids, texts)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes, counts, rows, done = [], [], [], 0
                for part in slices(batch, "text"):
                    if short.ids:
                        rows += [(done + row, *found) for row, *found in _short_matches(part.column(1), short)]
                    done += part.num_rows
                    words = split_words(letters_only(part.column(1)))
                    hashes.append(word_hashes(words))
                    counts.append(np.diff(words.first))
                if classes and hashes:
                    first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
                    rows += _matches(np.concatenate(hashes), first, classes, pairs)
                if rows:
                    row, item, distance, start, end = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row)), pa.array(item), pa.array(distance, pa.int32()),
                         pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                        names=["doc_id", "item_id", "distance", "start", "end"])
                del hashes
                release_memory()

        part = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")).mapInArrow(search, schema)
        found = found.unionByName(part) if found else part
    return found


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
