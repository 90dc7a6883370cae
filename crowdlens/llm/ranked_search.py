"""Ranked lexical search: the best documents for each of many queries.

How much a term counts in a document, its impact, depends on how often it is
there and on the document's length. The impacts of all terms of a document fold
into a short sketch: every term has a slot by its hash, and a slot keeps the
greatest impact. Looking up a query's terms in the sketches gives upper bounds
of its scores for a whole batch of documents at once. Documents are then scored
exactly, highest bound first, until no bound reaches the scores already found.

Documents are read twice and never shuffled: once to count how many hold each
query term, once to search. Queries are taken in blocks of bounded size.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from crowdlens.llm.words import LETTERS, batch_words, bound_batches, small_batches
from crowdlens.session import storage_root

SLOT_BITS = 14
BATCH_BYTES, BATCH_DOCS = 2 << 20, 1024
SCORED_AT_ONCE = 64
QUERY_BLOCK_CHARS = 1 << 22
_NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes last among equals
_ID_BITS = np.uint64(48)


def impact(times: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a term count in a document (see ``length_parts``)."""
    return 1_000_000_000 * times // (1000 * times + 12 * length_part)


def length_parts(terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """A quarter of it grows with the document's length against the average."""
    return 100 - 25 + 25 * terms * documents // max(all_terms, 1)


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class Queries:
    """A block of queries: all their distinct terms, and which of them each query has."""

    ids: list
    terms: np.ndarray  # sorted fingerprints
    places: list[np.ndarray]  # per query, where its distinct terms are in ``terms``
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> "Queries":
        words, starts = batch_words(pa.array(texts, pa.string()), LETTERS)
        terms, places = np.unique(words, return_inverse=True)
        parts = [np.unique(places[a:b], return_counts=True) for a, b in zip(starts[:-1], starts[1:])]
        return cls(ids, terms, [p for p, _ in parts], [n for _, n in parts])


class Batch:
    """Documents of a batch with the places of query terms in them."""

    def __init__(self, texts: pa.Array, terms: np.ndarray):
        self.words, starts = batch_words(texts, LETTERS)
        self.lengths = np.diff(starts).astype(np.int64)
        self.row = np.repeat(np.arange(len(texts)), self.lengths)
        at = np.minimum(np.searchsorted(terms, self.words), max(len(terms) - 1, 0))
        hit = terms[at] == self.words if len(terms) else np.zeros(len(at), bool)
        # Which document holds which query term, and how often.
        self.held, self.times = np.unique(self.row[hit] * len(terms) + at[hit], return_counts=True)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", BATCH_BYTES):
        for at in range(0, batch.num_rows, BATCH_DOCS):
            yield batch.slice(at, BATCH_DOCS)


def count_terms(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and how many documents hold each query term."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value)
        holding, documents, terms = np.zeros(size, np.int64), 0, 0
        for batch in _small(batches):
            b = Batch(batch["text"], shared.value)
            holding += np.bincount(b.held % max(size, 1), minlength=size)[:size]
            documents += int((b.lengths > 0).sum())
            terms += int(b.lengths.sum())
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, [-2, -1])), pa.array(np.append(holding[found], [documents, terms]))],
            ["place", "n"])

    sums = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect()
    totals = dict(map(tuple, sums))
    return totals.get(-2, 0), totals.get(-1, 0), np.array([totals.get(i, 0) for i in range(len(queries.terms))], np.int64)


def fold(batch: Batch, length_part: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Sketches of a batch of documents: a row per slot in use, a column per document.

    ``slots`` gives the row of every slot, or -1 where no query looks.
    """
    keys = (batch.row.astype(np.uint64) << _ID_BITS) | (batch.words >> (np.uint64(64) - _ID_BITS))
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(first, len(keys)))
    row = (keys[first] >> _ID_BITS).astype(np.int64)
    slot = slots[(keys[first] >> (_ID_BITS - np.uint64(SLOT_BITS))).astype(np.int64) & ((1 << SLOT_BITS) - 1)]
    seen = slot >= 0
    row, slot, values = row[seen], slot[seen], impact(times[seen], length_part[row[seen]])
    sketch = np.zeros((slots.max(initial=-1) + 1, len(length_part)), np.int64)
    # Terms of a slot are neighbours, as the slot is how their fingerprints begin.
    edge = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (slot[1:] != slot[:-1]))) if len(row) else []
    if len(edge):
        sketch[slot[edge], row[edge]] = np.maximum.reduceat(values, edge)
    return sketch


class Best:
    """The best documents of one query so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The least score that can still get in."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def _search_block(docs: DataFrame, queries: Queries, k: int, id_field: StructField) -> DataFrame:
    documents, all_terms, holding = count_terms(docs, queries)
    weights = np.array([weight(documents, int(n)) for n in holding], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        size = len(queries.terms)
        slot_of = (queries.terms >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        used, row_of = np.unique(slot_of, return_inverse=True)
        slots = np.full(1 << SLOT_BITS, -1)
        slots[used] = np.arange(len(used))
        factors = [weights[p] * n for p, n in zip(queries.places, queries.repeats)]
        best = [Best(k) for _ in queries.ids]
        for batch in _small(batches):
            b = Batch(batch["text"], queries.terms)
            if not len(b.held):
                continue
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            length_part = length_parts(b.lengths, documents, all_terms)
            sketch = fold(b, length_part, slots)
            impacts = impact(b.times.astype(np.int64), length_part[b.held // size])
            for top, places, factor in zip(best, queries.places, factors):
                bounds = factor @ sketch[row_of[places]]
                rows = np.flatnonzero(bounds >= top.needed)
                rows = rows[np.argsort(-bounds[rows], kind="stable")]
                for at in range(0, len(rows), SCORED_AT_ONCE):
                    if bounds[rows[at]] < top.needed:
                        break
                    some = rows[at:at + SCORED_AT_ONCE]
                    wanted = some[:, None] * size + places
                    found = np.minimum(np.searchsorted(b.held, wanted), len(b.held) - 1)
                    top.add(ids[some], np.where(b.held[found] == wanted, impacts[found], 0) @ factor)
        sizes = [len(b.ids) for b in best]
        if sum(sizes):
            names = pa.array(queries.ids, item_type).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            found = np.concatenate([b.ids for b in best])
            yield pa.RecordBatch.from_arrays(
                [names, pa.array(found, mask=found == _NO_ID), pa.array(np.concatenate([b.scores for b in best]))],
                ["item_id", "doc_id", "score"])

    item_type = pa.int64() if isinstance(id_field.dataType, LongType) else pa.string()
    found = docs.mapInArrow(search, StructType([id_field, StructField("doc_id", LongType()), StructField("score", LongType())]))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for every item (item_id, text).

    Terms are stretches of letters, digits and non-ASCII signs, with A-Z taken
    as a-z. Returns ``item_id, rank, doc_id, score``: scores above 0 only, the
    highest first, equal ones by ascending doc_id.

    Null and empty texts have no terms, so they are never found and find
    nothing. Rows with the same item_id are one item with the first of their
    texts in order. Documents that repeat each take a place; a null doc_id comes
    last among equal scores. Item ids that are no integers are returned as
    strings. Other columns are ignored.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    kind = "bigint" if items.schema["item_id"].dataType.typeName() in ("byte", "short", "integer", "long") else "string"
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    wanted = (items.select(F.col("item_id").cast(kind), F.col("text").cast("string"))
              .groupBy("item_id").agg(F.min("text").alias("text")).where("length(text) > 0"))
    chars = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, folder = -(-chars // QUERY_BLOCK_CHARS), f"{storage_root(spark)}/search/{uuid.uuid4().hex}"
    for block in range(blocks):
        held = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if held:
            queries = Queries.of([r.item_id for r in held], [r.text for r in held])
            _search_block(rows, queries, k, wanted.schema["item_id"]).write.parquet(f"{folder}/{block}")
    schema = StructType([wanted.schema["item_id"], StructField("rank", IntegerType()),
                         StructField("doc_id", LongType()), StructField("score", LongType())])
    return spark.read.schema(schema).parquet(f"{folder}/*") if blocks else spark.createDataFrame([], schema)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
