"""A blocked Bloom filter made of built-in functions.

Every key sets four bits inside one 64-bit block, so a membership test reads
a single array element. The number of blocks is fixed by the caller, not by
the data: the filter is one row of ``8 * blocks`` bytes however many keys it
holds, and more keys only mean more false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 4


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(hashed, 6 * BITS_PER_KEY), F.lit(blocks)).cast("int")


def _mask(hashed: Column) -> Column:
    bits = [F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(F.lit(63)) for i in range(BITS_PER_KEY)]
    one = F.lit(1).cast("bigint")
    mask = F.call_function("shiftleft", one, bits[0].cast("int"))
    for bit in bits[1:]:
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit.cast("int")))
    return mask


def blocked_filter(keys: DataFrame, hashed: Column, blocks: int) -> Column:
    """The filter over all rows of ``keys``, as a scalar subquery column.

    ``hashed`` is a 64-bit hash of the key. Rows with a null hash are left
    out; no keys give a filter that passes nothing.
    """
    spark = keys.sparkSession
    held = keys.where(hashed.isNotNull()).select(_block(hashed, blocks).alias("block"),
                                                 _mask(hashed).alias("mask"))
    empty = spark.range(blocks).select(F.col("id").cast("int").alias("block"),
                                       F.lit(0).cast("bigint").alias("mask"))
    merged = held.groupBy("block").agg(F.bit_or("mask").alias("mask")).unionByName(empty)
    merged = merged.groupBy("block").agg(F.bit_or("mask").alias("mask"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "mask")))
    return merged.agg(F.transform(ordered, lambda x: x["mask"]).alias("blocks")).scalar()


def might_contain(bits: Column, hashed: Column, blocks: int) -> Column:
    """False only when the key behind ``hashed`` is surely not in the filter."""
    mask = _mask(hashed)
    return F.get(bits, _block(hashed, blocks)).bitwiseAND(mask) == mask
