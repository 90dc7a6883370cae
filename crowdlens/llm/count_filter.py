"""Language-model scores from a log-frequency Bloom filter.

The filter keeps n-gram counts without keeping the n-grams. A count is rounded
to five significant bits; the n-gram is entered once for every power of two up
to it, and once for every further bit that is set. Repeated membership probes
give the count back, never too low. The filter grows with the corpus, so it is
built in pieces that each hold an equal share of the fingerprints. Scoring gets
them in parts of bounded size and holds one part at a time.

All pairs of words are entered, and all words but the frequent ones. Frequent
words make up at least 2**-20 of all tokens each, so there are at most 2**20,
and their exact counts are in memory. Those of the other words, which the
unigram score needs, are joined.

A word's probability after another one is its count there plus ``PRIOR`` times
its own frequency, over the count of the word before plus ``PRIOR``. So the
probabilities after any word add up to one. N-grams that the filter takes for
known would add to that sum, once for every word of the vocabulary; how many
entries say that an n-gram is known therefore follows the vocabulary's size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import words
from crowdlens.session import storage_root

FREQUENT_SHARE = 2.0 ** -20
COUNT_CHUNK = 1 << 21
SCORE_CHUNK = 1 << 21   # tokens that are looked up together
PIECE_TOKENS = 1 << 21  # n-grams of the text behind one piece of the filter
PART_BYTES = 32 << 20   # of the filter that a worker holds at a time
ADDED = 0.1             # added to every count
PRIOR = 100             # occurrences that a word's own frequency weighs as much as
BLOCK_ENTRIES = 5       # entries of the filter for each of its 64-bit blocks
FALSE_HITS = 0.0094     # share of missing entries that a filter so filled contains
FRACTION_BITS = 4       # significant bits of a count after the first
_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xD6E8FEB86659FD93)
# Entries of an n-gram by number: that it is known, its powers of two (two
# entries each) and the other bits of its count.
_POWERS, _FRACTION = 16, 150
_SLOTS = words.mix(np.arange(1, 161, dtype=np.uint64))


def held_out(doc_id: Column) -> Column:
    """The tenth of documents that the model never learns from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(10)) == 0, F.lit(False))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints with an end token after every text, and where texts begin."""
    found, first = words.batch_words(texts, words.NOT_SPACE)
    return np.insert(found, first[1:], _END), first + np.arange(len(first))


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return words.mix(before * _PAIR + word)


def _contexts(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text begins after an end token."""
    return np.concatenate([[_END], tokens[:-1]]).astype(np.uint64)


def _positions(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each value in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _count(docs: DataFrame, select: Callable[[np.ndarray], np.ndarray],
           pack: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """How often each n-gram that ``select`` takes from the tokens occurs in a
    chunk of the texts, as rows made by ``pack``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in words.small_batches(batches, "text"):
            held.append(select(_tokens(batch["text"])[0]))
            if sum(map(len, held)) >= COUNT_CHUNK:
                yield pack(*np.unique(np.concatenate(held), return_counts=True))
                held = []
        if held:
            yield pack(*np.unique(np.concatenate(held), return_counts=True))

    return docs.select("text").mapInArrow(run, schema)


def _rows(key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])


def _piece_of(key: np.ndarray, pieces: int) -> np.ndarray:
    """The piece of the filter that holds an n-gram; larger keys are in later ones."""
    return ((key >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)).astype(np.int64)


def _planes(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones and so
    on: small numbers leave runs of zeros, which compression removes."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


PACKED = "piece int, keys binary, counts binary"


def _packed(key: np.ndarray, n: np.ndarray, pieces: int) -> pa.RecordBatch:
    """Sorted n-grams and their counts as one row for each piece of the filter."""
    piece = _piece_of(key, pieces)
    present = np.unique(piece)
    cuts = np.append(np.searchsorted(piece, present), len(piece))
    spans = list(zip(cuts, cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array(present, pa.int32()),
         pa.array([_planes(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
         pa.array([_planes(n[a:b].astype(np.uint64)) for a, b in spans], pa.binary())], ["piece", "keys", "counts"])


def _pack_rows(counts: DataFrame, pieces: int) -> DataFrame:
    """Rows (key, n) in the packed form."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy().view(np.uint64)
            order = np.argsort(key)
            yield _packed(key[order], batch["n"].to_numpy()[order], pieces)

    return counts.select("key", "n").mapInArrow(run, PACKED)


def known_entries(distinct: int) -> int:
    """Entries that say an n-gram is known. With so many, the words of the
    vocabulary that seem to follow another one by mistake weigh less than three
    hundredths of ``PRIOR``; with up to a million words, less than one."""
    return max(3, math.ceil(math.log(max(distinct, 1) / (0.03 * PRIOR)) / -math.log(FALSE_HITS)))


def _blocks(key: np.ndarray, slot: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of an n-gram's entry in the filter."""
    h = words.mix(key + _SLOTS[slot])
    mask = np.zeros(len(h), np.uint64)
    for i in range(4):
        mask |= np.uint64(1) << ((h >> np.uint64(6 * i)) & np.uint64(63))
    return ((h >> np.uint64(24)) % np.uint64(size)).astype(np.int64), mask


def filter_counts(bits: np.ndarray, key: np.ndarray, entries: int) -> np.ndarray:
    """Counts of n-grams, to five significant bits; 0 for unknown ones."""
    def passing(at: np.ndarray, slot: int) -> np.ndarray:
        block, mask = _blocks(key[at], slot, len(bits))
        return at[(bits[block] & mask) == mask]

    known = np.arange(len(key))
    for slot in range(entries):
        known = passing(known, slot)
    power, found = np.zeros(len(key), np.int64), np.zeros(len(key))
    found[known] = 1
    active = known
    while len(active) and power[active[0]] < 62:
        active = passing(passing(active, _POWERS + 2 * int(power[active[0]])), _POWERS + 2 * int(power[active[0]]) + 1)
        power[active] += 1
    for bit in range(1, FRACTION_BITS + 1):
        found[passing(known[power[known] >= bit], _FRACTION + bit)] += 2.0 ** -bit
    return found * 2.0 ** power


def build_filter(key: np.ndarray, n: np.ndarray, entries: int) -> np.ndarray:
    """A filter over n-grams, sized by its entries; counts of equal keys are added."""
    key, at = np.unique(key, return_inverse=True)
    count = np.bincount(at, weights=n)
    step = 2.0 ** np.maximum(np.frexp(count)[1] - 1 - FRACTION_BITS, 0)
    count = np.round(count / step) * step
    power = np.frexp(count)[1] - 1
    fraction = (count / 2.0 ** power * 2 ** FRACTION_BITS).astype(np.int64)
    chosen = [(slot, slice(None)) for slot in range(entries)]
    chosen += [(_POWERS + 2 * p + i, power > p) for p in range(int(power.max(initial=0))) for i in (0, 1)]
    chosen += [(_FRACTION + b, (fraction >> (FRACTION_BITS - b)) & 1 == 1) for b in range(1, FRACTION_BITS + 1)]
    bits = np.zeros(max(64, sum(len(key[own]) for _, own in chosen) // BLOCK_ENTRIES), np.uint64)
    for slot, own in chosen:
        np.bitwise_or.at(bits, *_blocks(key[own], slot, len(bits)))
    return bits


def _build_parts(packed: DataFrame, pieces: int, entries: int) -> list[Broadcast]:
    """The filter over packed n-grams in parts, each a dict of pieces by number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, number = [], [], None
        for batch in batches:
            for piece, key, n in zip(*(batch[c].to_pylist() for c in ("piece", "keys", "counts"))):
                keys.append(np.cumsum(_from_planes(key), dtype=np.uint64))
                counts.append(_from_planes(n))
                number = piece
        if keys:
            bits = build_filter(np.concatenate(keys), np.concatenate(counts), entries)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([bits.tobytes()])], ["piece", "bits"])

    built = packed.repartitionById(pieces, F.col("piece")).mapInArrow(run, "piece int, bits binary").checkpoint()
    context = packed.sparkSession.sparkContext
    parts, held, size = [], {}, 0
    for row in built.coalesce(-(-pieces // 3)).toLocalIterator():
        held[row.piece] = np.frombuffer(row.bits, np.uint64)
        size += len(row.bits)
        if size >= PART_BYTES:
            parts.append(context.broadcast(held))
            held, size = {}, 0
    return [*parts, context.broadcast(held)] if held else parts


def _read(part: Broadcast) -> dict[int, np.ndarray]:
    """The pieces of a part. ``value`` would keep every part in memory, so it is
    taken only where Spark has no file to read again, as with encryption."""
    path = getattr(part, "_path", None)
    return part.load_from_path(path) if path else part.value


def _look_up(parts: list[Broadcast], pieces: int, entries: int, key: np.ndarray) -> np.ndarray:
    """Counts of n-grams, one part of the filter after the other."""
    distinct, at = np.unique(key, return_inverse=True)
    ends = np.searchsorted(_piece_of(distinct, pieces), np.arange(pieces + 1))
    found = np.zeros(len(distinct))
    for part in parts:
        for number, bits in _read(part).items():
            own = slice(ends[number], ends[number + 1])
            found[own] = filter_counts(bits, distinct[own], entries)
    return found[at]


def _model(counts: DataFrame) -> dict:
    """Totals, and the frequent words with their counts."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.where(F.col("n") >= total * FREQUENT_SHARE).toArrow()
    frequent = top["key"].to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    return {"total": total, "distinct": distinct, "frequent": frequent[order], "times": top["n"].to_numpy()[order]}


def probability(pair: np.ndarray, before: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Probability of words from their counts after the word before, the count
    of that word, and their own frequencies."""
    return (np.minimum(pair, before) + PRIOR * alone) / (before + PRIOR)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Identifiers, tokens and where texts begin, for many texts at a time."""
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def joined() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids, tokens, lengths = zip(*held)
        return pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(lengths))])

    for batch in words.small_batches(batches, "text", 4 << 20):
        tokens, first = _tokens(batch["text"])
        held.append((batch["doc_id"], tokens, np.diff(first)))
        if sum(len(x[1]) for x in held) >= SCORE_CHUNK:
            yield joined()
            held = []
    if held:
        yield joined()


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score.

    Tokens are the words of the text (A-Z as a-z, split at ASCII white space)
    and one end token, so null and empty texts have one. ``base_score`` is the
    log10 probability under exact word counts with 0.1 added to each, ``score``
    that of the filter's bigram model. The model learns from all documents that
    are not held out; with none, every token is unknown.
    """
    spark = docs.sparkSession
    storage_root(spark)
    words.bound_batches(spark)
    train = docs.where(~held_out(F.col("doc_id")))
    counts = _count(train, lambda tokens: tokens, _rows, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    model = _model(counts)
    total, whole = model["total"], model["total"] + ADDED * (model["distinct"] + 1)
    pieces = -(-total // PIECE_TOKENS) or 1
    entries = known_entries(model["distinct"])
    pairs = _count(train, lambda tokens: _pairs(_contexts(tokens), tokens), partial(_packed, pieces=pieces), PACKED)
    rare = _pack_rows(counts.where(F.col("n") < total * FREQUENT_SHARE), pieces)
    parts = _build_parts(pairs.unionByName(rare), pieces, entries)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for doc_id, tokens, first in _chunks(batches):
            at, known = _positions(m["frequent"], tokens)
            found = _look_up(parts, pieces, entries, np.concatenate([_pairs(_contexts(tokens), tokens), tokens[~known]]))
            count = np.zeros(len(tokens))
            count[known], count[~known] = m["times"][at[known]], found[len(tokens):]
            alone = (count + ADDED) / whole
            # The last token ends a text, as does the one before the first.
            score = np.log10(probability(found[:len(tokens)], np.roll(count, 1), alone))
            exact = np.where(known, np.log10(alone), 0.0)
            begins, rare = first[:-1], np.concatenate([[0], np.cumsum(~known)])[first]
            yield pa.RecordBatch.from_arrays(
                [doc_id, pa.array(np.diff(first)), pa.array(np.add.reduceat(known.astype(np.int64), begins)),
                 pa.array(np.add.reduceat(exact, begins)), pa.array(np.add.reduceat(score, begins)),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~known].view(np.int64)))],
                ["doc_id", "n_tokens", "known", "exact", "score", "rare"])

    scored = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, n_tokens bigint, known bigint, exact double, score double, rare array<bigint>").checkpoint()
    for part in parts:
        part.destroy()
    scored = scored.withColumn("row", F.monotonically_increasing_id())
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts, "key", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(
        F.log10((F.coalesce("n", F.lit(0)) + ADDED) / F.lit(float(whole)))).alias("rest"))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
                    (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("bigint").alias("train_tokens"),
                    (F.col("exact") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
