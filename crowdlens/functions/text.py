"""Normalisation of free-text names (teams, cities, sources, channels)."""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def trimmed(col: Column | str) -> Column:
    """Strip leading and trailing white space, keeping case."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def folded(col: Column | str) -> Column:
    """Trimmed and lower-cased; null stays null."""
    return F.lower(trimmed(col))


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each name (Spark has no built-in normaliser).

    Meant for distinct names, a small set, so the Python work stays tiny.
    """
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def canonical_name(col: Column | str) -> Column:
    """Unicode NFC form, trimmed and lower-cased: names that mean one team."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(trimmed(nfc(col)))
