"""Helpers shared by the tests: DuckDB views over bronze tables and
order-insensitive comparison of result sets."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd

BRONZE_TABLES = ("bronze_stadiums", "bronze_matches", "bronze_rivalries",
                 "bronze_crowd_stream", "bronze_ticket_updates", "bronze_stadium_clocks", "bronze_gate_counts")


def data_dir(name: str) -> str:
    """Folder of one test data set (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return bool(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _sorted([tuple(_norm(x) for x in r) for r in df.collect()])


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, _sorted([tuple(_norm(x) for x in r) for r in cur.fetchall()])


def assert_same(df, con, sql: str) -> None:
    cols, got = spark_rows(df)
    want_cols, want = sql_rows(con, sql)
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: spark={a} sql={b}"


class settings_of:
    """Temporarily change session settings."""

    def __init__(self, spark, **conf):
        self.spark, self.conf, self.old = spark, {k.replace("__", "."): v for k, v in conf.items()}, {}

    def __enter__(self):
        for k, v in self.conf.items():
            self.old[k] = self.spark.conf.get(k, None)
            self.spark.conf.set(k, v)
        return self

    def __exit__(self, *exc):
        for k, v in self.old.items():
            if v is None:
                self.spark.conf.unset(k)
            else:
                self.spark.conf.set(k, v)
