"""Lookup joins whose broadcast side has a checked size.

A lookup table is broadcast only after counting it against a row bound
(a ``limit(bound + 1).count()`` stops early, so the check itself is cheap).
Beyond the bound ``lookup_join`` shuffles, with every frequent key dealt over
several tasks, so that a key that very many rows share is neither joined nor
aggregated afterwards in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Row bound under which a lookup side is broadcast. Lookup rows here are a
# few short strings and numbers (well under 1 KiB), so the bound keeps a
# broadcast below ~200 MiB on executors.
MAX_BROADCAST_ROWS = 200_000

# Share of all rows from which a key counts as frequent: 500 keys at most.
FREQUENT_SHARE = 0.002

# Rows that one task of a large join or aggregation gets. Spark cuts shuffled
# rows by their compressed size, and readings compress so well that one task
# could get tens of millions of them.
ROWS_A_TASK = 1_000_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """In how many parts to deal out ``rows`` rows, at least as many as the session's setting."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_A_TASK))


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (a bounded count)."""
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    if df.isStreaming:
        return False
    return df.limit(max_rows + 1).count() <= max_rows


def sized(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small enough."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def salted_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], row_key: str,
                how: str = "left", salts: int = 32) -> DataFrame:
    """Equi-join that deals each key over ``salts`` tasks.

    The lookup's (short) rows are repeated once per salt, and every row of
    the large side takes the salt that its own ``row_key`` hashes to, so a key
    that a third of all rows share never meets in one task.
    """
    salt = F.pmod(F.xxhash64(row_key), F.lit(salts)).cast("int")
    spread = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", salt).join(spread, [*on, "_salt"], how).drop("_salt")


def frequent_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Hashes of the keys that at least ``FREQUENT_SHARE`` of ``rows`` have, and
    perhaps of some rarer ones, found in one pass."""
    found = rows.select(F.xxhash64(*on).alias("key")).stat.freqItems(["key"], FREQUENT_SHARE).first()
    return list(found[0] or []) if found else []


def dealt_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], row_key: str, how: str,
               frequent: Sequence[int], salts: int = 32, kept: list[DataFrame] | None = None,
               tasks: int | None = None) -> DataFrame:
    """Equi-join by a shuffle that deals only the ``frequent`` keys and null over ``salts`` tasks.

    All other lookup rows are sent once. The hint keeps Spark from broadcasting
    the lookup, whose size it guesses from compressed files. With a list in
    ``kept``, the lookup is shuffled only once however often the join runs, as in
    the batches of a stream; it is added to the list, to be unpersisted after that.
    ``tasks`` is the number of parts that both sides are dealt into; Spark chooses
    it by default.
    """
    often = F.xxhash64(*on).isin(list(frequent)) | F.col(on[0]).isNull()
    salt = F.when(often, F.pmod(F.xxhash64(row_key), F.lit(salts))).otherwise(0).cast("int")
    last = F.when(often, F.lit(salts - 1)).otherwise(0)
    spread = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), last)))
    if kept is not None:
        parts = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = spread.repartition(parts, *on, "_salt").sortWithinPartitions(*on, "_salt").persist()
        kept.append(spread)
        spread.count()  # Spark only knows how kept rows are dealt once they are there
    rows = rows.withColumn("_salt", salt)
    if tasks is not None:
        rows, spread = (side.repartition(tasks, *on, "_salt") for side in (rows, spread))
    return rows.join(spread.hint("merge"), [*on, "_salt"], how).drop("_salt")


def lookup_join(rows: DataFrame, lookup: DataFrame, on: Sequence[str], row_key: str, how: str = "left",
                counted: DataFrame | None = None, kept: list[DataFrame] | None = None) -> DataFrame:
    """Equi-join with a lookup: broadcast if its size allows, else by a shuffle.

    Frequent keys are looked for in ``counted``, by default in ``rows``. For a
    stream, pass the table that it reads. ``kept`` is explained in ``dealt_join``.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    if rows.isStreaming:
        return dealt_join(rows, lookup, on, row_key, how, frequent_keys(rows if counted is None else counted, on), kept=kept)
    seen = Observation()
    frequent = frequent_keys(rows.observe(seen, F.count(F.lit(1)).alias("rows")), on)
    return dealt_join(rows, lookup, on, row_key, how, frequent, tasks=tasks_for(rows.sparkSession, seen.get.get("rows", 0)))
