"""Benchmark passages in documents, by a prefix-filtered set join.

Benchmark items are cut into windows of consecutive words, and windows into
shingles. A document can only contain a window if it contains all of the
window's shingles, so one of them is enough to join on: the one that is rarest
in the corpus. Windows whose rarest shingle occurs nowhere are gone at once.
The shingle's position then fixes where the window would begin, which gives
length and positional bounds, and the words in that place are compared.

Only built-in functions are used. Document shingles are tested against a
Bloom filter of fixed size in the scan, so only possible hits are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.bloom import blocked_filter, might_contain
from crowdlens.llm.rows import document_key, drop_rows
from crowdlens.operators.lookup import salted_join
from crowdlens.session import storage_root

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FILTER_BLOCKS = 1 << 16
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z as a-z; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0))


def _shingle(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(length)])


def _windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Every distinct (item, window) with each of its shingles and their places."""
    cut = items.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text")).alias("all"))
    cut = cut.where(F.size("all") > 0).select("item_id", "all", F.least(F.size("all"), F.lit(window)).alias("length"))
    starts = F.sequence(F.lit(1), F.size("all") - F.col("length") + 1)
    rows = cut.select("item_id", "length", "all", F.explode(starts).alias("at")).select(
        "item_id", F.slice("all", F.col("at"), F.col("length")).alias("window")).distinct()
    width = F.least(F.size("window"), F.lit(shingle))
    rows = rows.select("*", width.alias("width"), F.explode(F.sequence(F.lit(0), F.size("window") - width)).alias("offset"))
    hashed = _shingle(F.col("window"), F.col("offset"), shingle)
    for length in range(1, shingle):
        hashed = F.when(F.col("width") == length, _shingle(F.col("window"), F.col("offset"), length)).otherwise(hashed)
    return rows.select("*", hashed.alias("shingle"))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per doc_id: n_words, n_hit, n_items, items_sha256, contaminated.

    An item's windows are its runs of ``window`` consecutive words; a shorter
    item is one window, one without words has none. ``n_hit`` counts the
    document's words inside any occurrence of a window, ``n_items`` the items
    with such a window, and ``items_sha256`` is the digest of their
    identifiers, sorted as text and joined by commas. Null and empty texts
    have no words. Repeated rows of a doc_id count as one document.
    """
    storage_root(docs.sparkSession)
    windows = _windows(items, window, shingle).checkpoint()
    widths = sorted(r[0] for r in windows.select("width").distinct().collect())  # at most ``shingle`` values
    texts = docs.select(F.col("doc_id").alias("doc_id"), text_words(F.col("text")).alias("words"))

    def shingles(first: int) -> DataFrame:
        """Every position of every text, from ``first`` on, with the shingles there."""
        at = texts.select("doc_id", "words", F.explode(F.sequence(F.lit(first), F.size("words"))).alias("at"))
        hashes = F.array(*[_shingle(F.col("words"), F.col("at"), w) for w in widths or [shingle]])
        return at.select("doc_id", "words", "at", F.explode(hashes).alias("shingle"))

    key = F.col("shingle")
    known = blocked_filter(windows, key, FILTER_BLOCKS)
    counts = (shingles(0).where(might_contain(known, key, FILTER_BLOCKS)).groupBy("shingle")
              .agg(F.count(F.lit(1)).alias("times")))
    rarest = (windows.join(counts, "shingle", "left").groupBy("item_id", "window")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")).alias("r"))
              .where("r.times > 0").select("item_id", "window", "r.shingle", "r.offset").checkpoint())

    # Position -1 stands for the document itself, so that clean ones stay too.
    needed = blocked_filter(rarest, key, FILTER_BLOCKS)
    document = F.col("at") < 0
    around = F.greatest(F.col("at") - window, F.lit(0))
    hits = (shingles(-1).where(document | might_contain(needed, key, FILTER_BLOCKS))
            .select("doc_id", F.size("words").alias("n_words"), "at", around.alias("from"),
                    F.when(~document, F.slice("words", around + 1, F.lit(2 * window + 1))).alias("near"),
                    F.when(document, F.xxhash64("doc_id")).otherwise(key).alias("shingle")))
    begin = F.col("at") - F.col("offset")
    there = F.slice("near", F.greatest(begin - F.col("from"), F.lit(0)) + 1, F.size("window"))
    fits = (begin >= 0) & (begin + F.size("window") <= F.col("n_words")) & (there == F.col("window"))
    found = salted_join(hits, rarest, ["shingle"], "doc_id").where(document | fits)
    covered = F.when(document, F.array(F.lit(None).cast("int"))).otherwise(
        F.sequence(begin, begin + F.size("window") - 1))
    spread = found.select("doc_id", "n_words", F.when(~document, F.col("item_id")).alias("item_id"),
                          F.explode(covered).alias("hit"))
    ids = F.array_sort(F.collect_set("item_id"))
    return (spread.groupBy("doc_id")
            .agg(F.max("n_words").cast("bigint").alias("n_words"), F.count_distinct("hit").alias("n_hit"), ids.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage, all columns kept."""
    key = document_key(docs)
    found = find_passages(docs.select(key.alias("doc_id"), "text"), items).where("contaminated")
    return drop_rows(docs, key, found.select(F.col("doc_id").alias("key")))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
