"""Dropping rows of a table by a key that is computed from them.

Identifiers can be null or stand for several texts, so the rows that an
operator rejects are found again by identifier and content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key(docs: DataFrame) -> Column:
    """64-bit key of a document; rows of equal identifier and text share it."""
    return F.xxhash64(docs["doc_id"].isNull(), docs["doc_id"], docs["text"].isNull(), docs["text"])


def _keyed(docs: DataFrame, key: Column) -> DataFrame:
    """Rows as one column beside their key, so that no names can clash."""
    length = F.coalesce(F.char_length(docs["text"]), F.lit(0))
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), key.alias("key"), length.alias("length"))


def drop_rows(docs: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``dropped`` (key)."""
    return _keyed(docs, key).join(dropped, "key", "left_anti").select("row.*")


def keep_rows(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """One row of ``docs`` for every key that stays.

    ``keys`` has each key once, with the number of rows that share it (n) and
    whether it stays (keep). Of several rows the one with the longest text is
    taken. Only keys that are dropped or shared are sent to the rows.
    """
    one = (_keyed(docs, key).join(keys.where("keep AND n > 1").select("key"), "key", "left_semi")
           .groupBy("key").agg(F.max_by("row", "length").alias("row")))
    return drop_rows(docs, key, keys.where("NOT keep OR n > 1").select("key")).unionByName(one.select("row.*"))
