"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Replaying merges looks for the best pair again after every merge. Instead,
every prefix of a piece of text has exactly one last token: the one that may
follow the last token of what is before it. An automaton over the vocabulary
finds all tokens that end at a place, a test on pairs of tokens tells which of
them may stand there, and following the tokens back from the end gives the
same ids as the merges would.

A text is first cut where the tokenizer itself always cuts. Words repeat, so a
worker keeps the ids of those it has met, up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from crowdlens.llm.words import bound_batches, small_batches

KEPT_WORDS, KEPT_PIECES, KEPT_PAIRS = 500_000, 300_000, 300_000
BLOCK_CHARS = 1 << 20
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The tokenizer's pattern: contractions, words, numbers and other signs, each
# with one space before it, and white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# Where it cuts whatever stands around: before the last space of a gap.
WORD_GAP = re.compile(rf" (?=[^{_SPACE}])")


def byte_of_sign() -> dict[str, int]:
    """The vocabulary writes bytes that print as they are, others as signs from U+0100 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens of a byte-level BPE tokenizer file, their merges and their bytes."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
        with store.open_input_stream(name) as f:
            spec = json.loads(f.read())
        model, cutter = spec["model"], spec.get("pre_tokenizer") or {}
        if (model.get("type", "BPE"), cutter.get("type"), spec.get("normalizer")) != ("BPE", "ByteLevel", None) \
                or cutter.get("add_prefix_space") or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        signs = byte_of_sign()
        ids = model["vocab"]
        self.bytes_of = {i: bytes(signs[c] for c in token) for token, i in ids.items()}
        # The time of the merge that makes a token; single bytes are there from the start.
        self.made = {i: -1 for i in ids.values()}
        self.halves: dict[int, tuple[int, int]] = {}
        for time, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            token = ids[left + right]
            self.made[token], self.halves[token] = time, (ids[left], ids[right])
        self.joined = {pair: token for token, pair in self.halves.items()}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.bytes_of.update({i: text.encode() for text, i in self.added.items()})

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the text of both tokens leaves just these two.

        The merges inside both are undone from the latest on. If the two
        tokens that then touch could have been merged before the merge just
        undone, they would have been, and the pair can't stand. Of merges
        alike, the one further left comes first.
        """
        made, before = self.made, len(self.made)
        while True:
            token = self.joined.get((left, right))
            if token is not None and made[token] < before:
                return False
            if made[left] > made[right]:
                before, left = made[left], self.halves[left][1]
            elif made[right] >= 0:
                before, right = made[right] + 1, self.halves[right][0]
            else:
                return True


class Remembered(dict):
    """Results of a function of one argument; forgets them all when it is full."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        result = self[key] = self.function(key)
        return result


class PrefixEncoder:
    def __init__(self, vocabulary: Vocabulary):
        self.added = vocabulary.added
        self.lengths = {i: len(text) for i, text in vocabulary.bytes_of.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in vocabulary.bytes_of}
        self.ends = ahocorasick.Automaton()
        for token in vocabulary.made:
            self.ends.add_word(vocabulary.bytes_of[token].decode("latin-1"), (self.lengths[token], token))
        self.ends.make_automaton()
        names = sorted(vocabulary.added, key=len, reverse=True)
        self.names = re.compile("|".join(map(re.escape, names))) if names else None
        self.pairs = Remembered(lambda pair: vocabulary.may_follow(pair >> 32, pair & 0xFFFFFFFF), KEPT_PAIRS)
        self.pieces = Remembered(self.piece, KEPT_PIECES)
        self.words = Remembered(lambda word: self.cut(" " + word), KEPT_WORDS)

    def piece(self, text: str) -> bytes:
        """Packed ids of a piece that the tokenizer doesn't cut any further."""
        data, pairs = text.encode().decode("latin-1"), self.pairs
        last = [None] * len(data)  # the last token of the prefix that ends at each place
        for at, (length, token) in self.ends.iter(data):
            if last[at] is None and (length > at or pairs[last[at - length] << 32 | token]):
                last[at] = token
        ids, at = [], len(data) - 1
        while at >= 0:
            ids.append(self.packed[last[at]])
            at -= self.lengths[last[at]]
        return b"".join(reversed(ids))

    def cut(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))

    def _plain(self, text: str) -> Iterator[bytes]:
        """Ids of a text without added tokens, a block of it at a time."""
        at = 0
        while at < len(text):
            gap = WORD_GAP.search(text, at + BLOCK_CHARS)
            end = gap.start() if gap else len(text)
            first, *words = WORD_GAP.split(text[at:end])
            yield self.cut(first)
            yield b"".join(map(self.words.__getitem__, words))
            at = end

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        parts, at = [], 0
        for name in self.names.finditer(text) if self.names else ():
            parts += [*self._plain(text[at:name.start()]), self.packed[self.added[name[0]]]]
            at = name.end()
        return b"".join([*parts, *self._plain(text[at:] if at else text)])


class Decoder:
    """Joins the bytes of tokens; ids that the vocabulary lacks stand for nothing."""

    def __init__(self, vocabulary: Vocabulary):
        size = max(vocabulary.bytes_of) + 1
        texts = [vocabulary.bytes_of.get(i, b"") for i in range(size)] + [b""]
        self.unknown, self.lengths = size, np.array([len(t) for t in texts])
        self.starts, self.data = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, packed: bytes) -> str:
        ids, parts = np.frombuffer(packed, "<u4"), []
        for at in range(0, len(ids), BLOCK_CHARS):
            block = np.minimum(ids[at:at + BLOCK_CHARS], self.unknown)
            lengths = self.lengths[block]
            ends = np.cumsum(lengths)
            places = np.repeat(self.starts[block] - ends + lengths, lengths) + np.arange(ends[-1])
            parts.append(self.data[places].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(path: str) -> PrefixEncoder:
    return PrefixEncoder(Vocabulary(path))


@lru_cache(maxsize=1)
def _decoder(path: str) -> Decoder:
    return Decoder(Vocabulary(path))


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (doc_id, text).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    Names of added tokens in a text become those tokens. A null or empty text
    has no ids; rows that repeat are encoded each; other columns are ignored.
    ``tokenizer`` is a file that every executor can read.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("string"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in small_batches(batches, "text", 2 << 20):
            ids = [encoder.encode(text.as_py() or "") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return rows.mapInArrow(encode, StructType([rows.schema["doc_id"], StructField("ids", BinaryType())]))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` for rows as ``encode_texts`` returns them.

    Bytes that are no UTF-8 become U+FFFD; null or empty ids give an empty text.
    """
    rows = encoded.select("doc_id", "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(tokenizer)
        for batch in batches:
            texts = [decoder.decode(ids.as_py() or b"") for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField("text", StringType())]))


def document_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: counts and SHA-256 of both.

    ``tokenizer`` defaults to the byte-level BPE file in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
