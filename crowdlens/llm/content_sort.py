"""Exact duplicate removal by sorting the corpus on its content.

Texts are compared without white space. Sampled splitters deal the rows into
ranges of the normalised text, an external sort brings equal texts next to
each other, and one pass compares each text in full with its neighbour. The
splitters are short (the first characters, a digest, then length and
identifier), so sampling them stays cheap, and a text with very many copies
is cut into several ranges instead of filling one task. A group that crosses
a range border shows up in the border runs alone, at most two per range,
which are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.rows import keep_rows
from crowdlens.llm.words import bound_batches
from crowdlens.session import storage_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SPLITTER_CHARS = 24
_RUN_SCHEMA = ("doc_id bigint, keep_id bigint, group_size bigint, head boolean, edge boolean, part int, "
               "neg_length int, text_sha256 string")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of copies and first row of every run of equal texts in a sorted range."""
    part = TaskContext.get().partitionId()
    names = ["doc_id", "neg_length", "text_sha256"]
    held = last = None  # rows of the run that may go on, and its text
    first_run = True

    def emit(rows: pa.Table, starts: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        run = np.cumsum(starts) - 1
        heads = np.flatnonzero(starts)
        sizes = np.diff(np.append(heads, len(starts)))
        return pa.RecordBatch.from_arrays([
            rows["doc_id"].combine_chunks(), rows["doc_id"].take(pa.array(heads[run])).combine_chunks(),
            pa.array(sizes[run], pa.int64()), pa.array(starts), pa.array(edges[run]),
            pa.array(np.full(len(starts), part, np.int32)), rows["neg_length"].combine_chunks(),
            rows["text_sha256"].combine_chunks()],
            ["doc_id", "keep_id", "group_size", "head", "edge", "part", "neg_length", "text_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch["content"]
        starts = np.ones(batch.num_rows, bool)
        starts[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        starts[0] = last is None or text[0].as_py() != last
        last = text[batch.num_rows - 1].as_py()
        rows = pa.Table.from_batches([batch.select(names)])
        if held is not None:
            rows = pa.concat_tables([held, rows])
            starts = np.concatenate([[True], np.zeros(held.num_rows - 1, bool), starts])
        cut = int(np.flatnonzero(starts)[-1])
        if cut:
            edges = np.zeros(int(starts[:cut].sum()), bool)
            edges[0], first_run = first_run, False
            yield emit(rows.slice(0, cut), starts[:cut], edges)
        held = rows.slice(cut)
    if held is not None:
        yield emit(held, np.arange(held.num_rows) == 0, np.ones(1, bool))


def content_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Rows are copies when their texts are equal without white space; a null
    text counts as empty, and empty texts are copies of each other. The row
    with the most characters stays, then the one with the smallest
    identifier (null ones first). If a row occurs twice, one of the two is
    kept. The result is materialised in the session's shared folder.
    """
    storage_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
                       (-F.char_length(text)).alias("neg_length"))
    rows = rows.select("*", F.sha2("content", 256).alias("text_sha256"))
    order = [F.substring("content", 1, SPLITTER_CHARS), F.col("text_sha256")]
    ties = [F.col("neg_length"), F.col("doc_id").asc_nulls_first()]
    ranges = rows.repartitionByRange(*order, *ties).sortWithinPartitions(*order, F.col("content"), *ties)
    runs = ranges.mapInArrow(_mark_runs, _RUN_SCHEMA).checkpoint()
    # Runs at range borders: two rows per range at most, so they are broadcast.
    borders = (runs.where("edge AND head").groupBy("text_sha256")
               .agg(F.min(F.struct("neg_length", "part", "keep_id")).alias("_first"),
                    F.sum("group_size").alias("_size"), F.count(F.lit(1)).alias("_runs")).where("_runs > 1"))
    joined = runs.join(F.broadcast(borders), "text_sha256", "left")
    crosses = F.col("_runs").isNotNull()
    return joined.select(
        "doc_id", F.when(crosses, F.col("_first.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("head") & (~crosses | (F.col("_first.part") == F.col("part")))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row already holds.

    Identifiers may be null or repeated: one row stays for each text.
    """
    def key(digest: Column) -> Column:
        return F.concat_ws(" ", digest, F.col("doc_id").cast("bigint").cast("string"))

    keys = (content_groups(docs).groupBy(key(F.col("text_sha256")).alias("key"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("kept").alias("keep")))
    content = F.regexp_replace(F.coalesce(docs["text"], F.lit("")), WHITE_SPACE, "")
    return keep_rows(docs, key(F.sha2(content, 256)), keys)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return content_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
