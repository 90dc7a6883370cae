"""Declared schemas of the bronze tables and typed readers for them.

Bronze tables arrive as one Parquet dataset per table in a folder. Readers
cast every column to its declared type (a no-op when the file already has it,
which the optimizer removes) and select only declared columns, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

STADIUMS = "bronze_stadiums"
MATCHES = "bronze_matches"
RIVALRIES = "bronze_rivalries"
READINGS = "bronze_crowd_stream"
TICKET_UPDATES = "bronze_ticket_updates"
STADIUM_CLOCKS = "bronze_stadium_clocks"
GATE_COUNTS = "bronze_gate_counts"

_TYPES = {"int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
          "string": StringType(), "timestamp": TimestampType()}


def _struct(*columns: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in columns])


SCHEMAS: dict[str, StructType] = {
    STADIUMS: _struct(("stadium_id", "int"), ("stadium", "string"), ("city", "string"),
                      ("capacity", "bigint")),
    MATCHES: _struct(("match_id", "bigint"), ("team_a", "string"), ("team_b", "string"),
                     ("phase", "string"), ("stadium_id", "int"), ("kickoff", "timestamp")),
    RIVALRIES: _struct(("team_a", "string"), ("team_b", "string"), ("rivalry_score", "bigint")),
    READINGS: _struct(("reading_id", "bigint"), ("match_id", "bigint"),
                      ("event_time", "timestamp"), ("ingest_time", "timestamp"),
                      ("tickets_sold_pct", "double"), ("crowd_pressure", "double"),
                      ("weather_risk", "double"), ("source", "string")),
    TICKET_UPDATES: _struct(("update_id", "bigint"), ("match_id", "bigint"),
                            ("update_time", "timestamp"), ("opening_pct", "double"),
                            ("increment_pct", "double"), ("channel", "string")),
    STADIUM_CLOCKS: _struct(("stadium_id", "bigint"), ("utc_offset_min", "int")),
    GATE_COUNTS: _struct(("count_id", "bigint"), ("match_id", "bigint"), ("stadium_id", "bigint"),
                         ("gate", "int"), ("stand", "string"), ("count_time", "timestamp"),
                         ("entered", "int"), ("exited", "int")),
}

DIMENSIONS = (STADIUMS, MATCHES, RIVALRIES)


def table_path(bronze_dir: str, name: str) -> str:
    return f"{bronze_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns, each cast to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_bronze(spark: SparkSession, bronze_dir: str, name: str) -> DataFrame:
    """Read one bronze table from ``bronze_dir`` under its declared schema."""
    return conform(spark.read.parquet(table_path(bronze_dir, name)), SCHEMAS[name])


def readings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return read_bronze(spark, bronze_dir, READINGS)


def matches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return read_bronze(spark, bronze_dir, MATCHES)


def stadiums(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return read_bronze(spark, bronze_dir, STADIUMS)


def rivalries(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return read_bronze(spark, bronze_dir, RIVALRIES)


def ticket_updates(spark: SparkSession, bronze_dir: str) -> DataFrame:
    return read_bronze(spark, bronze_dir, TICKET_UPDATES)
