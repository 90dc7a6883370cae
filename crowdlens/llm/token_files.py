"""Token files for training: one wavelet matrix per shard.

Documents are sorted by identifier, encoded, and written in shards of a few
million tokens. A shard file holds its documents' identifiers and lengths and
a wavelet matrix of all its tokens, so it takes as many bits per token as the
vocabulary needs and still answers look-ups without being unpacked.

Every task writes files under names of its own, and a table beside them lists
those of the tasks that succeeded. A lost executor therefore leaves unused
files at worst, never a shard that is missing or read twice.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm.wavelet import WaveletMatrix
from crowdlens.llm.words import bound_batches, small_batches
from crowdlens.session import storage_root

SHARD_TOKENS = 1 << 22
END_ID = 2
REMEMBERED_WORDS, REMEMBERED_PIECES = 1_500_000, 100_000
LINES = 64  # words that are encoded together
_NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id
_SHARDS = "part int, number int, file string, tokens bigint, documents bigint"


class WordCachingEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    The tokenizer first cuts a text by the pattern below and never joins what
    that separates, so the pieces can be encoded alone. It also always cuts at
    a single space. A text is therefore split at its spaces, and new words are
    encoded together, a line each. Texts with adjacent white space are cut by the
    pattern as a whole, and only their new pieces are encoded.
    """

    CUT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.names = re.compile("|".join(map(re.escape, names)) or "(?!)")
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.after_space: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Tokens of texts that the pattern has yet to cut."""
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces.clear()
        cut = [self.CUT.findall(t) for t in texts]
        new = list({p for pieces in cut for p in pieces}.difference(self.pieces))
        for piece, encoded in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.pieces[piece] = np.array(encoded.ids, "<u4").tobytes()
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]

    def _learn(self, words: set[str]) -> None:
        """Remember the tokens of words that stand after a space.

        No token spans a line end, so those of many words come from one call.
        Words with other white space could run into it and are cut on their own.
        """
        plain = [w for w in words if w.split() == [w]] if len(self.line_end) == 1 else []
        if plain:
            groups = [" " + "\n ".join(plain[i:i + LINES]) + "\n" for i in range(0, len(plain), LINES)]
            encoded = self.tokenizer.encode_batch(groups, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), "<u4")
            ends, data = (np.flatnonzero(ids == self.line_end[0]) * 4).tolist(), ids.tobytes()
            self.after_space.update(zip(plain, [data[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends)], strict=True))
        rest = list(words.difference(plain))
        self.after_space.update(zip(rest, self._encode([" " + w for w in rest])))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The tokens of each text as little-endian 32-bit integers.

        A text that names a special token is left to the tokenizer as a whole.
        """
        named = {i: np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
                 for i, t in enumerate(texts) if self.names.search(t)}
        texts = ["" if i in named else t for i, t in enumerate(texts)]
        cut = [[t] if re.search(r"\s\s", t) else t.split(" ") for t in texts]
        if len(self.after_space) > REMEMBERED_WORDS:
            self.after_space.clear()
        self._learn(set().union(*[words[1:] for words in cut]).difference(self.after_space))
        return [named.get(i) or b"".join([first, *map(self.after_space.__getitem__, words[1:])])
                for i, (first, words) in enumerate(zip(self._encode([words[0] for words in cut]), cut))]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordCachingEncoder:
    return WordCachingEncoder(path)


def _shard_bytes(ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray, bits: int) -> bytes:
    head = np.array([len(ids)], "<i8").tobytes() + ids.astype("<i8").tobytes() + lengths.astype("<i8").tobytes()
    return head + WaveletMatrix.build(tokens, bits).to_bytes()


def read_shard(path: str) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Identifiers and token counts of a shard's documents, and its tokens."""
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name) as f:
        data = f.read()
    n = int(np.frombuffer(data, "<i8", 1)[0])
    return (np.frombuffer(data, "<i8", n, 8), np.frombuffer(data, "<i8", n, 8 + 8 * n),
            WaveletMatrix.from_bytes(memoryview(data)[8 + 16 * n:]))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into files under ``path``.

    Every document ends with ``end_id``, so a null or empty text is that one
    token. Rows with a null doc_id come first. ``tokenizer`` is a file that
    every executor can read; ``path`` is a URI on shared storage.
    """
    bound_batches(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, attempt = _encoder(tokenizer), TaskContext.get().partitionId(), uuid.uuid4().hex
        store, folder = fs.FileSystem.from_uri(path)
        held: list[tuple[np.ndarray, list[bytes]]] = []
        end, number = np.array([end_id], "<u4").tobytes(), 0

        def flush() -> pa.RecordBatch:
            nonlocal held, number
            tokens = np.frombuffer(b"".join(t for _, texts in held for t in texts), "<u4")
            lengths = np.array([len(t) // 4 for _, texts in held for t in texts], np.int64)
            file = f"shard-{part:05}-{number:05}-{attempt}.wm"
            with store.open_output_stream(f"{folder}/{file}") as f:
                f.write(_shard_bytes(np.concatenate([ids for ids, _ in held]), lengths, tokens, encoder.bits))
            row = [part, number, file, len(tokens), len(lengths)]
            held, number = [], number + 1
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["part", "number", "file", "tokens", "documents"])

        size = 0
        for batch in small_batches(batches, "text", 2 << 20):
            texts = [t + end for t in encoder([t or "" for t in batch["text"].to_pylist()])]
            held.append((batch["doc_id"].fill_null(_NO_ID).to_numpy(), texts))
            size += sum(map(len, texts)) // 4
            if size >= shard_tokens:
                yield flush()
                size = 0
        if held:
            yield flush()

    fs_uri, folder = fs.FileSystem.from_uri(path)
    fs_uri.create_dir(folder, recursive=True)
    order = F.col("doc_id").asc_nulls_first()
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(order)
     .sortWithinPartitions(order).mapInArrow(write, _SHARDS).write.parquet(f"{path}/shards"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the tokens of all documents before it, ``ids_crc32`` is
    the checksum of the document's tokens as little-endian 32-bit integers.
    """
    shards = spark.read.schema(_SHARDS).parquet(f"{path}/shards")
    # One short row per shard, so their running total fits one task.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                ids, lengths, matrix = read_shard(f"{path}/{file}")
                tokens, ends = matrix.tokens().astype("<u4"), np.cumsum(lengths)
                sums = [zlib.crc32(tokens[b - n:b]) for b, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == _NO_ID), pa.array(start + ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A task per shard: the few short rows that name them must not end up together.
    return placed.repartition(max(1, shards.count())).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold.

    ``tokenizer`` defaults to the byte-level BPE file in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = f"{storage_root(spark)}/tokens/{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer)
    return read_token_files(spark, path)
