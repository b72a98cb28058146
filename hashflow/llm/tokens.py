"""Token ids of a corpus in compressed shard files, as wavelet matrices.

Documents are range-partitioned by id; each task encodes its range and writes one
shard file. A shard holds blocks of a few million tokens: per block the documents'
ids and lengths and the bit planes of a :class:`WaveletMatrix`. Tokens can be decoded,
counted and looked up from the files alone.

Pieces of text repeat far more often than texts, so a task encodes each different
piece once. Texts are cut only before a blank that starts a word and between a letter and
a mark, where the tokenizer's own split always falls, so the ids equal those of the
whole text.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hashflow.llm.wavelet import WaveletMatrix
from hashflow.llm.words import release_memory, slices, text_bytes
from hashflow.session import job_folder
from hashflow.sources.tables import read_table

BLOCK_TOKENS = 2_000_000
#: Bytes of text per shard file. A task learns its pieces anew, so larger shards take less time per text.
SHARD_BYTES = 32 << 20
#: Bytes of text encoded at once: bounds the memory of the arrays made per byte and piece.
ENCODED_BYTES = 4 << 20
#: Different pieces a task remembers; it starts afresh beyond that.
KNOWN_PIECES = 500_000
#: Pieces joined to one text for the tokenizer; its results take far more memory than the ids.
JOINED_PIECES = 1_000
#: First bytes of characters that are never white space: printable ASCII, and U+00C0 to U+07FF. The
#: tokenizer splits before a blank that one of them follows.
WORD_START = np.array([32 < b < 127 or 0xC3 <= b < 0xE0 for b in range(256)])
#: Between an ASCII letter and one of these marks the tokenizer splits too.
LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
STOP = np.isin(np.arange(256), list(b".,;:!?"))
BLOCK_SCHEMA = ("part int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, "
                "planes array<binary>, counts array<binary>")


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, each different piece of text once."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core; more threads would only compete with those.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # In a byte-level vocabulary each character of a token stands for one byte of text.
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()}
        self.sizes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str], size: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """Encode new pieces of ``size`` bytes, remember their ids and return their numbers.

        Pieces that begin with a blank and a word (``joined``) are joined, since the tokenizer splits
        between them again; the sizes of the tokens tell where each one ends.
        """
        order = np.concatenate([np.flatnonzero(~joined), np.flatnonzero(joined)])
        pieces, alone = [pieces[i] for i in order], len(order) - int(joined.sum())
        texts = pieces[:alone] + ["".join(pieces[at: at + JOINED_PIECES]) for at in range(alone, len(pieces), JOINED_PIECES)]
        # One text at a time: results take much memory until only the ids are left.
        ids = np.concatenate([np.array(self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.uint32) for t in texts])
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(size[order])) + 1
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(self.rows), len(self.rows) + len(order))
        self.rows.update(zip(pieces, range(len(self.rows), len(self.rows) + len(order))))
        self.ends = np.concatenate([self.ends, ends + self.ends[-1]])
        self.ids = np.concatenate([self.ids, ids])
        return number

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column and the number of ids of each row; null counts as empty."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        after = data[1:]
        cut[1: len(data)] |= LETTER[data[:-1]] & STOP[after]
        cut[: len(after)] |= (data[:-1] == 32) & WORD_START[after]
        at = np.flatnonzero(cut)
        if len(at) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_pylist()
        if len(self.rows) + len(different) > KNOWN_PIECES:
            self._forget()
        known = self.rows.get
        number = np.fromiter((known(p, -1) for p in different), np.int64, len(different))
        new = np.flatnonzero(number < 0)
        if len(new):
            held, bounds = text_bytes(coded.dictionary)
            size, start = np.diff(bounds)[new], bounds[new]
            joined = (size > 1) & (held[start] == 32) & WORD_START[held[np.minimum(start + 1, len(held) - 1)]]
            number[new] = self._learn([different[i] for i in new], size, joined)
        row = number[coded.indices.to_numpy()]
        length = self.ends[row + 1] - self.ends[row]
        end = np.cumsum(length)
        place = np.arange(end[-1]) + np.repeat(self.ends[row] - (end - length), length)
        total = np.concatenate([[0], end])[np.searchsorted(at, offsets)]
        return self.ids[place], np.diff(total)


def _block(number: int, doc_ids: list, lengths: list[np.ndarray], ids: list[np.ndarray], bits: int) -> pa.RecordBatch:
    every = np.concatenate(ids)
    matrix = WaveletMatrix.build(every.astype(np.uint16) if bits <= 16 else every, bits)
    return pa.RecordBatch.from_pylist([{
        "part": TaskContext.get().partitionId(), "block": number, "n_tokens": matrix.n,
        "doc_ids": [i for x in doc_ids for i in x.to_pylist()], "lengths": np.concatenate(lengths),
        "planes": [x.tobytes() for x in matrix.planes], "counts": [x.tobytes() for x in matrix.counts]}],
        schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_tokens", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                          ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary()))]))


def write_token_shards(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                       doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, end each with ``end_id``, and write the ids to shard files in ``path``.

    Shards follow ascending document id (null first), within one id the text. A null
    text counts as empty and gives the end id alone. Other columns are not stored; an
    empty table gives no blocks.
    """
    bits = max(1, (max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) - 1).bit_length())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encoder = PieceEncoder(tokenizer_json)
        number, held, doc_ids, lengths, ids = 0, 0, [], [], []
        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                found, n = encoder.encode(part.column(1))
                every = np.full(len(found) + len(n), end_id, np.uint32)
                inside = np.ones(len(every), bool)
                inside[np.cumsum(n + 1) - 1] = False
                every[inside] = found
                doc_ids.append(part.column(0))
                lengths.append(n + 1)
                ids.append(every)
                held += len(every)
                if held >= BLOCK_TOKENS:
                    yield _block(number, doc_ids, lengths, ids, bits)
                    number, held, doc_ids, lengths, ids = number + 1, 0, [], [], []
        if held:
            yield _block(number, doc_ids, lengths, ids, bits)
        del encoder, doc_ids, lengths, ids
        release_memory()

    texts = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(size // SHARD_BYTES + 1, docs.sparkSession.sparkContext.defaultParallelism)
    ordered = (texts.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_matrix(row: dict) -> WaveletMatrix:
    """The wavelet matrix of one stored block."""
    return WaveletMatrix(row["n_tokens"], [np.frombuffer(x, np.uint8) for x in row["planes"]],
                         [np.frombuffer(x, np.uint32) for x in row["counts"]])


def token_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, decoded from the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of
    its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("part", "block", "n_tokens")
    # One row per shard file, then one per block of a shard.
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    start = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block")) - F.col("n_tokens")
    starts = sizes.join(before, "part").select("part", "block", start.alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = read_matrix(row).ids().astype("<u4")
                ends = np.cumsum(row["lengths"])
                lengths = np.array(row["lengths"])
                crc = [zlib.crc32(ids[e - n: e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(crc, pa.int64()),
                     pa.array([row["part"]] * len(ends), pa.int32()), pa.array([row["block"]] * len(ends), pa.int32())],
                    names=["doc_id", "inside", "n_tokens", "ids_crc32", "part", "block"])

    rows = blocks.mapInArrow(decode, "doc_id long, inside long, n_tokens long, ids_crc32 long, part int, block int")
    return (rows.join(starts, ["part", "block"])
            .select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"))


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """(doc_id, position) of every occurrence of a token, looked up without decoding the shards."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                matrix = read_matrix(row)
                places = np.array([matrix.select(token, k) for k in range(matrix.rank(token))], np.int64)
                ends = np.cumsum(row["lengths"])
                doc = np.searchsorted(ends, places, side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["doc_ids"][d] for d in doc], pa.int64()),
                     pa.array(places - (ends[doc] - np.array(row["lengths"])[doc]), pa.int64())], names=["doc_id", "position"])

    return spark.read.schema(BLOCK_SCHEMA).parquet(path).mapInArrow(find, "doc_id long, position long")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file, from ``folder`` or else the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token shards of ``docs`` and return what the files hold of each document."""
    path = job_folder(spark, "token-shards")
    write_token_shards(docs, path, tokenizer_file())
    return token_documents(spark, path)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token position, count and checksum of every document, read back from its shard file."""
    return tokenized(spark, read_table(spark, data_dir, "documents"))
