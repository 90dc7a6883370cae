"""Hard negatives for training embeddings, found dimension by dimension.

For each anchor vector the search wants its nearest rows of the same label, and
rows of other labels that come close to those without reaching them. Tasks hold
their vectors by column. An anchor reads the columns where its own numbers are
largest first; what the columns still unread can add lies between a least and a
greatest amount, known from the smallest and largest number in each. Rows that
can no longer enter any answer leave the set of candidates, so the last columns
are read for few rows.

Anchors are taken in blocks of bounded size. Every block meets all vectors, each
task keeps its best rows only, and a window joins what the tasks found.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm.words import bound_batches
from crowdlens.session import storage_root

ANCHORS_A_BLOCK = 2048
BLOCK_BYTES = 16 << 20
COLUMNS_A_STEP = 16


def matrix_of(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as the columns of an array with a row per dimension.

    Shorter vectors end in zeros; dimensions beyond ``width`` are left out.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=0)) if width is None else width
    out = np.zeros((width, len(vectors)), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = place < width
    out[place[used], row[used]] = vectors.flatten().to_numpy()[used]
    return out


class Columns:
    """Vectors by column, with the smallest and largest number of each."""

    def __init__(self, matrix: np.ndarray):
        self.matrix, self.least, self.most = matrix, matrix.min(axis=1), matrix.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Candidates of ``rows`` that ``keep(least, most)`` leaves to the end, and their exact scores.

        ``keep`` gets the least and the greatest score that each candidate may
        still have, and says which of them stay.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        a = anchor[order]
        ends = np.stack([a * self.least[order], a * self.most[order]])
        # What all columns from a given one on can add.
        low, high = (np.append(np.cumsum(x[::-1])[::-1], 0) for x in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), COLUMNS_A_STEP):
            to = min(at + COLUMNS_A_STEP, len(order))
            scores += a[at:to] @ self.matrix[np.ix_(order[at:to], rows)]
            stay = keep(scores + low[to], scores + high[to])
            rows, scores = rows[stay], scores[stay]
        return rows, scores


def _kth(values: np.ndarray, k: int) -> int | None:
    """The k-th largest value, if there are as many."""
    return np.partition(values, -k)[-k] if len(values) >= k else None


def _among_best(k: int) -> Callable:
    """Keeps what may be among the ``k`` highest scores."""
    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        surely = _kth(least, k)
        return most >= surely if surely is not None else np.ones(len(most), bool)
    return keep


def _among_best_in(windows: np.ndarray, k: int) -> Callable:
    """Keeps what may be among the ``k`` highest scores inside any of the windows."""
    def keep(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(most), bool)
        for low, high in windows[windows[:, 0] <= windows[:, 1]]:
            surely = _kth(least[(least >= low) & (most <= high)], k)
            stay |= (most >= (low if surely is None else surely)) & (least <= high)
        return stay
    return keep


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, smaller ids first among equals."""
    return np.lexsort((ids, -scores))[:k]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined into blocks of about ``BLOCK_BYTES``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _search(vectors: DataFrame, anchors: list, find: Callable) -> DataFrame:
    """Rows of ``find(anchor, columns, ids, labels)`` for every anchor and block of vectors.

    ``find`` yields (group, ids, scores); the result has a row per id.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            width = max(len(a["vector"]) for a in shared.value)
            columns = Columns(matrix_of(block["vector"], width))
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            found = []
            for a in shared.value:
                vector = np.zeros(width, np.int64)
                vector[:len(a["vector"])] = a["vector"]
                found += [(a["vec_id"], *rows) for rows in find(a, vector, columns, ids, labels)]
            sizes = [len(f[2]) for f in found]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array([f[i] for f in found], np.int64), sizes)) for i in (0, 1)]
                    + [pa.array(np.concatenate([f[i] for f in found])) for i in (2, 3)],
                    ["anchor_id", "place", "vec_id", "score"])

    return vectors.mapInArrow(search, "anchor_id bigint, place bigint, vec_id bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` rows of each anchor and place, numbered from 1."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives of every anchor and each of its nearest rows of the same label.

    Both inputs have ``vec_id bigint, vector array<bigint>, label`` (an
    integer); scores are inner products and must fit 64 bits. An anchor's
    positives are its ``positives`` highest-scoring other rows of its label. For
    each of them, the result has the ``negatives`` highest-scoring rows of
    other labels whose score lies between ``least_percent`` and
    ``most_percent`` of the positive's. Ties go to the smaller id; fewer rows
    are returned where there are no more.

    Rows with a null id, vector or label take no part. Shorter vectors count
    as ending in zeros. Rows with the anchor's id are the anchor itself; of
    anchors with one id, the smallest vector counts. Vectors that repeat under
    an id each take a place. Other columns are ignored.
    """
    bound_batches(vectors.sparkSession)
    spark, folder = vectors.sparkSession, f"{storage_root(vectors.sparkSession)}/negatives/{uuid.uuid4().hex}"

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>"),
                           F.col("label").cast("bigint")).where("vec_id IS NOT NULL AND vector IS NOT NULL AND label IS NOT NULL")

    rows = usable(vectors)
    wanted = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("a"))
    blocks = -(-wanted.count() // ANCHORS_A_BLOCK)
    for block in range(blocks):
        held = [r.asDict() for r in wanted.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
                .select("vec_id", "a.*").collect()]
        if not held:
            continue

        def nearest(a: dict, vector: np.ndarray, columns: Columns, ids: np.ndarray, labels: np.ndarray) -> Iterator:
            same, scores = columns.scan(vector, np.flatnonzero((labels == a["label"]) & (ids != a["vec_id"])),
                                        _among_best(positives))
            first = _first(ids[same], scores, positives)
            yield 0, ids[same][first], scores[first]

        near = _ranked(_search(rows, held, nearest), positives).collect()
        scores_of: dict[int, list[int]] = {}
        for r in sorted(near, key=lambda r: r.rank):
            scores_of.setdefault(r.anchor_id, []).append(r.score)
        # 100 * score must lie between these multiples of the positive's score.
        windows = {a: np.array([(-(-least_percent * s // 100), most_percent * s // 100) for s in scores])
                   for a, scores in scores_of.items()}

        def between(a: dict, vector: np.ndarray, columns: Columns, ids: np.ndarray, labels: np.ndarray) -> Iterator:
            limits = windows.get(a["vec_id"], ())
            if len(limits):
                other, scores = columns.scan(vector, np.flatnonzero(labels != a["label"]),
                                             _among_best_in(limits, negatives))
                for place, (low, high) in enumerate(limits, 1):
                    inside = np.flatnonzero((scores >= low) & (scores <= high))
                    first = inside[_first(ids[other][inside], scores[inside], negatives)]
                    yield place, ids[other][first], scores[first]

        found = _ranked(_search(rows, [a for a in held if a["vec_id"] in windows], between), negatives) if windows \
            else spark.createDataFrame([], "anchor_id bigint, place bigint, vec_id bigint, score bigint, rank int")
        pairs = spark.createDataFrame([(r.anchor_id, r.rank, r.vec_id, r.score) for r in near],
                                      "anchor_id bigint, place bigint, positive_id bigint, positive_score bigint")
        found.join(F.broadcast(pairs), ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/{block}")
    schema = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
              "negative_score bigint")
    return spark.read.schema(schema).parquet(f"{folder}/*") if blocks else spark.createDataFrame([], schema)


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth of the stored embeddings.

    Numbers are taken in 256ths, rounded down; vectors with a missing or
    non-finite number are left out. Every seventh row counts under the next label.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"), label.alias("label"))
    return mine_negatives(vectors, vectors.where("vec_id % 100 = 0"))
