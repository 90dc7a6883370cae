"""Near-duplicate documents by a grouped prefix join on word shingles.

Two sets that are similar enough must share one of their rarest shingles, so
only a short prefix of each set, rarest shingle first, is joined. Documents of
equal sets are one node, and nodes of equal prefix and size form one group, so
that the join meets each group once; surviving group pairs are expanded and
their members compared in full.

Thousands of variants of one text would still give millions of pairs, though
a few thousand of them connect the same documents. So the join runs in two
steps. First every list of groups that share a shingle is compared with its
most central group alone, the one with the fewest rarer shingles. Then only
those pairs of a list are compared that the first step has not connected.
Every pair that could link two unconnected documents is verified, so the
components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.llm import words
from crowdlens.llm.bloom import blocked_filter, might_contain
from crowdlens.llm.graph import components
from crowdlens.llm.rows import document_key, keep_rows
from crowdlens.operators.lookup import salted_join
from crowdlens.session import storage_root

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# A shingle counts as frequent from this share of all shingles on, so there are
# at most 2**20 frequent ones whatever the size of the corpus.
FREQUENT_SHARE = 2.0 ** -20
COUNT_CHUNK = 1 << 22
# Bits of a sketch, for sets below and from LONG_SET shingles.
SKETCH_BITS, LONG_SKETCH_BITS, LONG_SET = 1 << 10, 1 << 14, 2000
FILTER_BLOCKS = 1 << 16
LIST_BLOCKS = 1 << 18
_FACTORS = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _doc_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every text, and where each text's begin."""
    hashed, first = words.batch_words(texts, words.NOT_SPACE)
    n = np.diff(first)
    joined = np.zeros(max(len(hashed) - size + 1, 0), np.uint64)
    for k in range(size):
        joined += hashed[k:len(hashed) - size + 1 + k] * _FACTORS[k] if len(joined) else np.uint64(0)
    joined = words.mix(joined)
    parts, counts = [], np.zeros(len(n), np.int64)
    for i in np.flatnonzero(n):
        a, b = first[i], first[i + 1]
        if n[i] < size:  # the whole sequence is one shingle
            whole = (hashed[a:b] * _FACTORS[size:size + n[i]]).sum(dtype=np.uint64)
            parts.append(words.mix(np.array([whole], np.uint64)))
        else:
            own = np.sort(joined[a:b - size + 1])
            parts.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        counts[i] = len(parts[-1])
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum(counts)])


def _frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Frequent shingles in sorted order, and in how many documents each is.

    Tasks count chunk by chunk and pass on what reaches the share of a frequent
    shingle in a chunk, as every frequent one does somewhere. The counts only
    set the order in which shingles are joined: any order gives the same pairs,
    a good one gives few candidates.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def flush() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            many = times >= max(2, total * FREQUENT_SHARE)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[many].view(np.int64), 0)), pa.array(np.append(times[many], 0)),
                 pa.array(np.append(np.zeros(many.sum(), np.int64), total))], ["shingle", "times", "total"])

        for batch in words.small_batches(batches, "text"):
            held.append(_doc_shingles(batch["text"], size)[0])
            total += len(held[-1])
            if total >= COUNT_CHUNK:
                yield flush()
                held, total = [], 0
        if held:
            yield flush()

    counts = (docs.select("text").mapInArrow(count, "shingle bigint, times bigint, total bigint")
              .groupBy("shingle").agg(F.sum("times").alias("times"), F.sum("total").alias("total")).checkpoint())
    total = counts.agg(F.sum("total")).first()[0] or 0
    top = counts.where(F.col("times") >= max(2, total * FREQUENT_SHARE)).select("shingle", "times").toArrow()
    found = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], top["times"].to_numpy()[order]


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, a digest of the set, its prefix and its sketch.

    The sketch has a bit for every value of a short hash, set where an odd
    number of shingles has that value. Two sketches can't differ in more bits
    than the sets differ in shingles.
    """
    known, times = _frequent_shingles(docs, size)
    shared = docs.sparkSession.sparkContext.broadcast((known, times))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        known, times = shared.value
        for batch in words.small_batches(batches, "text"):
            found, first = _doc_shingles(batch["text"], size)
            freq = np.zeros(len(found), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                freq = np.where(known[at] == found, times[at], 0)
            digests, prefixes, sketches = [], [], []
            for a, b in zip(first, first[1:]):
                own, n = found[a:b], b - a
                keep = n - -(-n * percent // 100) + 1 if n else 0
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if n else None)
                prefixes.append(own[np.argsort(freq[a:b], kind="stable")[:keep]].view(np.int64))
                bits = SKETCH_BITS if n < LONG_SET else LONG_SKETCH_BITS
                odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.diff(first), pa.int32()), pa.array(digests, pa.binary()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "size", "digest", "prefix", "sketch"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, size int, digest binary, prefix array<bigint>, sketch array<bigint>").checkpoint()


def _sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The full sets of the documents in ``nodes``."""
    key = F.xxhash64("node")
    bits = blocked_filter(nodes, key, FILTER_BLOCKS)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text").where(
        might_contain(bits, key, FILTER_BLOCKS)).join(nodes, "node", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, "text", 2 << 20):
            found, first = _doc_shingles(batch["text"], size)
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["node"], lists], ["node", "shingles"])

    return texts.mapInArrow(run, "node bigint, shingles array<bigint>")


def _may_link(percent: int, a: str, b: str) -> Column:
    """Length and positional bounds of a pair found at its first common shingle."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = F.least(size_a - F.col(f"{a}.pos"), size_b - F.col(f"{b}.pos"))
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (rest * (100 + percent) >= (size_a + size_b) * percent))


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Sketches tell most of the others, so few sets have to be sent around.
    """
    def end(side: str) -> DataFrame:
        return nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                            F.col("sketch").alias(f"sketch_{side}"))

    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, n: total + n)
    differ = F.when(F.size("sketch_a") == F.size("sketch_b"), differ).otherwise(0)
    both = F.col("size_a") + F.col("size_b")
    pairs = (pairs.join(end("a"), "a").join(end("b"), "b")
             .where((both - differ) * (100 + percent) >= 2 * both * percent).select("a", "b").checkpoint())
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
    sets = _sets(docs, ends, size).checkpoint()
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(left, "a").join(right, "b").where(common * 100 >= union * percent).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Sets hold the distinct shingles of ``shingle_words`` words (A-Z as a-z,
    split at ASCII white space); a shorter text is one shingle. Documents are
    linked when their sets overlap in at least ``percent`` percent of their
    union, and ``component_id`` is the smallest doc_id that links lead to.
    Null and empty texts have no shingles and are linked with nothing. A row
    without identifier gets the component of its copies, or null. If a doc_id
    stands for several texts, it is linked when any of them is.
    """
    spark = docs.sparkSession
    storage_root(spark)
    words.bound_batches(spark)
    profiles = _profiles(docs, shingle_words, percent)
    named = profiles.where("size > 0 AND doc_id IS NOT NULL")
    nodes = named.groupBy("digest").agg(F.min(F.struct("doc_id", "size", "prefix", "sketch")).alias("n")).select(
        "digest", F.col("n.doc_id").alias("node"), "n.size", "n.prefix", "n.sketch")
    nodes = nodes.select("*", F.min("node").over(Window.partitionBy("size", "prefix")).alias("group")).checkpoint()
    members = nodes.select("group", "node")

    # Lists of the groups that share a shingle. Most shingles are in one group
    # alone, which a Bloom filter tells before anything but a count is shuffled.
    postings = nodes.where("group = node").select("group", "size", F.posexplode("prefix").alias("pos", "shingle"))
    shared = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle").checkpoint()
    key = F.xxhash64("shingle")
    postings = postings.where(might_contain(blocked_filter(shared, key, LIST_BLOCKS), key, LIST_BLOCKS))
    lists = (postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("pos", "size", "group")).alias("c"))
             .where("n > 1").select("shingle", "c"))
    postings = postings.join(lists, "shingle").select("shingle", "c", F.struct("pos", "size", "group").alias("p")).checkpoint()
    central = (postings.where(F.col("p.group") != F.col("c.group")).where(_may_link(percent, "p", "c"))
               .select(F.col("p.group").alias("group"), F.col("c.group").alias("b")).distinct())
    pairs = (central.join(members, "group").select(F.col("node").alias("a"), "b")
             .unionByName(members.where("node <> group").select(F.col("node").alias("a"), F.col("group").alias("b"))))
    several = members.where("node <> group").select("group").distinct()
    links = _verified(docs, nodes, pairs, shingle_words, percent).checkpoint()

    # Pairs of a list that the first step has left in different components.
    labels = components(links)
    labelled = members.join(labels, "node", "left").select("group", "node", F.coalesce("component", "node").alias("label"))
    inside = labelled.join(several, "group", "left_semi").join(
        nodes.select("group", F.struct(F.lit(0).alias("pos"), "size").alias("p")).dropDuplicates(["group"]), "group")
    entries = (postings.select("shingle", F.col("p.group").alias("group"), F.struct("p.pos", "p.size").alias("p"))
               .join(labelled, "group").select("shingle", "node", "label", "p")
               .unionByName(inside.select(F.xxhash64("group").alias("shingle"), "node", "label", "p")))
    sizes = entries.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n"))
    main = (sizes.groupBy("shingle").agg(F.max(F.struct("n", "label")).alias("main"), F.count(F.lit(1)).alias("labels"))
            .where("labels > 1").select("shingle", F.col("main.label").alias("main")))
    mixed = entries.join(main, "shingle").checkpoint()
    x, y = mixed.where("label <> main").alias("x"), mixed.alias("y")
    open_pairs = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
                         & _may_link(percent, "x.p", "y.p"))
                  .select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct())
    found = components(links.unionByName(_verified(docs, nodes, open_pairs, shingle_words, percent)))

    placed = nodes.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return (salted_join(profiles.select("doc_id", "size", "digest"), placed, ["digest"], "doc_id")
            .select("doc_id", F.col("size").cast("bigint").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates, the one
    with the smallest doc_id; all columns are kept.

    Documents without words all stay, but rows that repeat both identifier and
    text count as one. Rows without identifier stay only if no other one can.
    """
    key = document_key(docs)
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("key")).agg(
        F.first("component_id").alias("component"), F.count(F.lit(1)).alias("n"))
    names = docs.select(key.alias("key"), F.col("doc_id").alias("id")).distinct()
    named = groups.join(names, "key").select("key", "n", "component", F.struct(F.col("id").isNull(), "id", "key").alias("rank"))
    best = named.groupBy("component").agg(F.min("rank").alias("best")).select(F.col("best.key").alias("key"), F.lit(True).alias("best"))
    return keep_rows(docs, key, named.join(best, "key", "left").select("key", "n", F.col("best").isNotNull().alias("keep")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, for sets of 4 words and an overlap of 85 %."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 4, 85)
