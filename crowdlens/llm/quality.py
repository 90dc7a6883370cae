"""Document quality by attention-based multiple-instance learning.

Only whole documents carry labels, while what makes one bad may stand in a few
of its passages. Every passage is encoded on its own (frequencies of
character-class pairs and of repeated words, then a learned layer), a gated
attention learned from the document labels weighs the passages, and the
weighted sum of their codes is scored. No vocabulary is involved, so the
model works across languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import words

PASSAGE_BYTES = 1000
TRAIN_DOCUMENTS = 8000   # labelled documents that training uses at most
TRAIN_PASSAGES = 128     # passages of one document that training uses at most
KEEP_SCORE = 0.7
STEPS, BATCH, RATE = 1500, 128, 4e-3
CODE, GATE = 24, 12

# Character classes of the encoding.
_CLASSES = ("\n", " \t", "0123456789", ".", ",", "!?", "|", "'\"-;:()", "")
_CLASS = np.full(256, len(_CLASSES), np.uint8)  # other ASCII signs
for _i, _chars in enumerate(_CLASSES):
    for _c in _chars:
        _CLASS[ord(_c)] = _i
_CLASS[65:91], _CLASS[97:123], _CLASS[128:] = len(_CLASSES) + 1, len(_CLASSES) + 2, len(_CLASSES) + 3
_KINDS = len(_CLASSES) + 4
FEATURES = _KINDS * _KINDS + 3


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text.

    Passages of equal size cover the whole text, however long it is; an empty
    or null text is one empty passage.
    """
    data, offsets = words.text_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(lengths)), counts)
    begins = offsets[:-1][text] + (np.arange(first[-1]) - first[text]) * PASSAGE_BYTES
    n = len(begins)
    x = np.zeros((n, FEATURES), np.float32)
    if len(data):
        ends = np.append(begins[1:], len(data))
        passage = np.repeat(np.arange(n), ends - begins)
        kind = _CLASS[data].astype(np.int64)
        pair = (passage[1:] * _KINDS + kind[:-1]) * _KINDS + kind[1:]
        x[:, :-3] = np.bincount(pair, minlength=n * _KINDS * _KINDS).reshape(n, -1)
        x[:, :-3] /= np.maximum(x[:, :-3].sum(1, keepdims=True), 1)
        starts, stops = words.word_spans(data, offsets, words.NOT_SPACE)
        if len(starts):
            hashed, at = words.hash_words(data, starts, stops), passage[starts]
            many = np.maximum(np.bincount(at, minlength=n), 1)
            same = np.concatenate([[False], hashed[1:] == hashed[:-1]])
            x[:, -3] = np.bincount(at, weights=same, minlength=n) / many
            x[:, -2] = np.minimum(np.bincount(at, weights=stops - starts, minlength=n) / many / 20, 2)
    x[:, -1] = 1
    return np.sqrt(x), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(m: dict, x: np.ndarray, counts: np.ndarray) -> dict:
    """Passage codes, attention weights and the score of each document."""
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    doc = np.repeat(np.arange(len(counts)), counts)
    code = np.tanh(x @ m["encode"])
    tanh, gate = np.tanh(code @ m["attend"]), _sigmoid(code @ m["gate"])
    raw = (tanh * gate) @ m["weigh"]
    weight = np.exp(raw - np.maximum.reduceat(raw, first)[doc])
    weight /= np.add.reduceat(weight, first)[doc]
    whole = np.add.reduceat(weight[:, None] * code, first)
    return {"first": first, "doc": doc, "code": code, "tanh": tanh, "sigma": gate, "weight": weight,
            "whole": whole, "score": _sigmoid(whole @ m["out"] + m["bias"][0])}


def score_documents(model: dict, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _forward(model, x, counts)["score"] if len(counts) else np.zeros(0)


def fit(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, seed: int = 1) -> dict:
    """Fit encoder, gated attention and output by gradient descent (Adam)."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, CODE), "attend": (CODE, GATE), "gate": (CODE, GATE), "weigh": (GATE,), "out": (CODE,)}
    m = {k: rng.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()}
    share = (labels.sum() + 1) / (len(labels) + 2)
    m["bias"] = np.array([np.log(share / (1 - share))])
    if len(np.unique(labels)) < 2:
        return m | {"out": np.zeros(CODE)}  # nothing to tell apart: the share of good documents
    first = np.concatenate([[0], np.cumsum(counts)])
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in m.items()}
    step = 0
    while step < STEPS:
        order = rng.permutation(len(labels))
        for docs in np.array_split(order, -(-len(order) // BATCH)):
            rate = RATE * max(0, 1 - step / STEPS)
            bx = np.concatenate([x[first[d]:first[d + 1]] for d in docs])
            f = _forward(m, bx, counts[docs])
            doc, weight, code = f["doc"], f["weight"], f["code"]
            err = (f["score"] - labels[docs]) / len(docs)
            d_whole = (err[:, None] * m["out"])[doc]
            d_weight = (code * d_whole).sum(1)
            d_raw = weight * (d_weight - np.add.reduceat(weight * d_weight, f["first"])[doc])
            d_tanh = d_raw[:, None] * m["weigh"] * f["sigma"] * (1 - f["tanh"] ** 2)
            d_gate = d_raw[:, None] * m["weigh"] * f["tanh"] * f["sigma"] * (1 - f["sigma"])
            d_code = weight[:, None] * d_whole + d_tanh @ m["attend"].T + d_gate @ m["gate"].T
            grads = {"encode": bx.T @ (d_code * (1 - code ** 2)), "attend": code.T @ d_tanh, "gate": code.T @ d_gate,
                     "weigh": (f["tanh"] * f["sigma"]).T @ d_raw, "out": f["whole"].T @ err, "bias": err.sum(keepdims=True)}
            step += 1
            for k, g in grads.items():
                mean, square = moments[k]
                mean += 0.1 * (g + 1e-5 * m[k] - mean)
                square += 0.001 * (g * g - square)
                m[k] = m[k] - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return m


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAIN_DOCUMENTS) -> dict:
    """Learn from labelled documents that are not held out, ``most`` at most.

    Of more labelled documents a fixed random choice is used, and of a very
    long one ``TRAIN_PASSAGES`` passages from all over the text. Rows of
    ``labels`` without identifier or quality are left out. Without any labels
    every document scores 0.5.
    """
    words.bound_batches(docs.sparkSession)
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text"):
            x, counts = encode_passages(batch["text"])
            starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
            counts, all_counts = np.minimum(counts, TRAIN_PASSAGES), counts
            x = x[np.concatenate([a + np.arange(n) * whole // n for a, n, whole in zip(starts, counts, all_counts)])]
            first = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["quality"].cast(pa.int32()), pa.array(counts, pa.int32()),
                 pa.array([x[a:b].astype(np.float16).tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                ["doc_id", "quality", "passages", "features"])

    sample = rows.mapInArrow(encode, "doc_id bigint, quality int, passages int, features binary").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("passages", "ascending")])
    x = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float16).astype(np.float32).reshape(-1, FEATURES)
    return fit(x, sample["passages"].to_numpy(), sample["quality"].to_numpy().astype(float))


def score(docs: DataFrame, model: dict) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``score`` is the probability of good quality, ``predicted`` is 1 from
    ``KEEP_SCORE`` on. Null and empty texts are scored as one empty passage.
    """
    words.bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score_documents(model, *encode_passages(batch["text"])), pa.float64())],
                ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below ``KEEP_SCORE``, all columns kept."""
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text", 2 << 20):
            yield batch.filter(pa.array(score_documents(model, *encode_passages(batch["text"])) >= KEEP_SCORE))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
