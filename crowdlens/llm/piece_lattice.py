"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

The pieces found in a word are the edges of a lattice, which is folded from left
to right into the best path (Viterbi). Characters that no piece covers become
byte pieces. The path of a word depends on the word alone, so a worker keeps the
paths of those it has met, up to a fixed number. Texts are therefore encoded
where they are read, and nothing is shuffled.

The path maximises the sum of the pieces' log probabilities. Vocabularies that
were trained by merging pairs store the rank of the merge instead, from which a
probability is estimated by Zipf's law. Their best path is not always the one
that replaying the merges gives, but it decodes to the same text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from crowdlens.llm.prefix_bpe import Remembered
from crowdlens.llm.words import bound_batches, small_batches

KEPT_WORDS = 500_000
# A word with the space before it, or a single white-space character. Longer
# words are cut, so that no lattice grows without bound.
WORD = r" ?[^\x20\x09-\x0D]{1,48}|[\x20\x09-\x0D]"
_FALLBACK_SCORE = -1e7
_ZIPF_SHIFT = 10
_SPACE = "▁"  # how the vocabulary writes a space


def load_pieces(spark: SparkSession, model: str) -> tuple[DataFrame, int]:
    """Ordinary pieces (piece, id, score) of a model file, and the id of byte piece 0."""
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=model)
    ranked = all(sp.get_score(i) == int(sp.get_score(i)) for i in range(sp.get_piece_size()))
    norm = math.log(math.log(sp.get_piece_size()))

    def score(i: int) -> float:
        return -math.log(_ZIPF_SHIFT - sp.get_score(i)) - norm if ranked else sp.get_score(i)

    rows = [(sp.id_to_piece(i).replace(_SPACE, " "), i, float(score(i))) for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    return spark.createDataFrame(rows, "piece string, id int, score double"), sp.piece_to_id("<0x00>")


class Lattice:
    """Best paths of words through a table of pieces (piece, id, score)."""

    def __init__(self, pieces: list[tuple[str, int, float]], byte_zero: int):
        self.byte_zero = byte_zero
        self.ends = ahocorasick.Automaton()
        # Of equal pieces the last one stays: the likeliest, then the first by id.
        for piece, number, score in sorted(pieces, key=lambda p: (p[2], -p[1])):
            self.ends.add_word(piece, (len(piece), score, number.to_bytes(4, "little")))
        self.ends.make_automaton()
        self.single = {piece for piece, _, _ in pieces if len(piece) == 1}
        self.paths = Remembered(self.path, KEPT_WORDS)

    def _edges(self, word: str) -> Iterator[tuple[int, tuple[int, float, bytes]]]:
        """Pieces by the place of their last character, longer ones first, with
        the bytes of every character that is no piece itself."""
        found: list[list] = [[] for _ in word]
        for at, edge in self.ends.iter(word):
            found[at].append(edge)
        for at, edges in enumerate(found):
            if word[at] not in self.single:
                packed = b"".join((self.byte_zero + b).to_bytes(4, "little") for b in word[at].encode())
                edges.append((1, _FALLBACK_SCORE, packed))
            yield from ((at, edge) for edge in edges)

    def path(self, word: str) -> bytes:
        """Packed ids of the best path; of equal ones, that with the longest last piece."""
        best, last = [0.0] + [-math.inf] * len(word), [None] * len(word)
        for at, edge in self.ends.iter(word) if self.single.issuperset(word) else self._edges(word):
            score = best[at + 1 - edge[0]] + edge[1]
            if score > best[at + 1]:
                best[at + 1], last[at] = score, edge
        ids, at = [], len(word)
        while at:
            length, _, packed = last[at - 1]
            ids.append(packed)
            at -= length
        ids.reverse()
        return b"".join(ids)


@lru_cache(maxsize=1)
def _lattice(table: Broadcast) -> Lattice:
    return Lattice(*table.value)


def segment_words(words: DataFrame, pieces: DataFrame, byte_zero: int) -> DataFrame:
    """``words`` (word, and any other columns) with the ids of the best path.

    A text of several words gets their paths one after the other.
    """
    # The vocabulary has a fixed size, whatever the corpus.
    table = words.sparkSession.sparkContext.broadcast(([tuple(r) for r in pieces.select("piece", "id", "score").collect()], byte_zero))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, cut = _lattice(table).paths, re.compile(WORD)
        for batch in small_batches(batches, "word", 1 << 20):
            found = [b"".join(map(paths.__getitem__, cut.findall(text or ""))) for text in batch["word"].to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return words.mapInArrow(run, StructType([*words.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def _marked(text: Column) -> Column:
    """The text with the leading space that encoding adds; empty stays empty."""
    return F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise(F.lit(""))


def encode(docs: DataFrame, pieces: DataFrame, byte_zero: int) -> DataFrame:
    """One row per row of ``docs``: doc_id and its pieces' ids.

    Null and empty texts have no pieces. Every other text decodes to itself.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _marked(F.col("text")).alias("word"))
    return segment_words(texts, pieces, byte_zero).select("doc_id", F.col("ids").alias("pieces"))


def decode(encoded: DataFrame, pieces: DataFrame, byte_zero: int) -> DataFrame:
    """doc_id, pieces and the text that the pieces stand for."""
    rows = pieces.select("id", "piece").collect()  # the vocabulary
    table = [b""] * (max(byte_zero + 255, *(r.id for r in rows)) + 1)
    table[byte_zero:byte_zero + 256] = [bytes([i]) for i in range(256)]
    for row in rows:
        table[row.id] = row.piece.encode()
    shared = encoded.sparkSession.sparkContext.broadcast(pa.array(table, pa.large_binary()))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            lists = batch["pieces"]
            parts = shared.value.take(lists.flatten())
            places = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
            ends = np.frombuffer(parts.buffers()[1], np.int64)[:len(parts) + 1][places] if len(parts) else places
            data = bytes(parts.buffers()[2] or b"") if len(parts) else b""
            texts = [data[a:b].decode()[1:] for a, b in zip(ends, ends[1:])]  # without the leading space
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(texts, pa.string())],
                                             ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(join, "doc_id bigint, pieces array<int>, text string")


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``docs`` as doc_id and pieces; ``model`` defaults to the SentencePiece
    model in ``TOKENIZER_DIR``."""
    return encode(docs, *load_pieces(docs.sparkSession, model or _default_model()))


def _default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document, and the digest of the text they decode to."""
    pieces, byte_zero = load_pieces(spark, _default_model())
    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), pieces, byte_zero)
    return decode(encoded, pieces, byte_zero).select(
        "doc_id", F.size("pieces").cast("bigint").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("text_sha256"))
