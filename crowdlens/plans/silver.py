"""Silver: every crowd reading enriched with its match, stadium and rivalry.

The three lookups are first joined among themselves into a match context
(small: one row per match row and matching stadium and rivalry rows). Each
reading then needs one left lookup on ``match_id`` instead of three: the
context is broadcast when its checked size allows, otherwise joined by a
shuffle that deals the readings of frequent matches over several tasks.

Left outer joins associate here because the stadium and rivalry conditions
only reference match columns and reject nulls, so
``R ⟕ M ⟕ S ⟕ V == R ⟕ (M ⟕ S ⟕ V)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.risk import importance_score, rivalry_or_default
from crowdlens.operators.lookup import lookup_join, sized
from crowdlens.sources import bronze

SILVER_COLUMNS = (
    "reading_id", "stadium_id", "match_id", "event_time", "tickets_sold_pct",
    "crowd_pressure", "weather_risk", "team_a", "team_b", "phase", "stadium",
    "city", "capacity", "rivalry_score", "importance_score",
)
SILVER_SCHEMA_DDL = (
    "reading_id bigint, stadium_id int, match_id bigint, event_time timestamp, "
    "tickets_sold_pct double, crowd_pressure double, weather_risk double, "
    "team_a string, team_b string, phase string, stadium string, city string, "
    "capacity bigint, rivalry_score bigint, importance_score double"
)


def match_lookup(matches: DataFrame, stadiums: DataFrame, rivalries: DataFrame) -> DataFrame:
    """Match rows with their stadium and ordered-pair rivalry (left joins).

    Repeated keys are kept and multiply rows, as they do in silver.
    """
    m = matches.select("match_id", "team_a", "team_b", "phase", "stadium_id")
    s = stadiums.select("stadium_id", "stadium", "city", "capacity")
    v = rivalries.select(F.col("team_a").alias("r_team_a"), F.col("team_b").alias("r_team_b"),
                         "rivalry_score")
    # Lookup-to-lookup joins: all sides are small tables that the planner
    # sizes from their files; only the result, which meets the readings,
    # gets an explicit bounded count (see enrich_frame).
    ctx = m.join(s, "stadium_id", "left")
    ctx = ctx.join(v, (ctx.team_a == v.r_team_a) & (ctx.team_b == v.r_team_b), "left")
    return ctx.drop("r_team_a", "r_team_b")


def enrich_frame(readings: DataFrame, matches: DataFrame, stadiums: DataFrame,
                 rivalries: DataFrame, keep: tuple[str, ...] = (), counted: DataFrame | None = None,
                 kept: list[DataFrame] | None = None) -> DataFrame:
    """Silver rows for a batch or streaming DataFrame of readings.

    ``keep`` names extra reading columns to carry after the silver columns.
    For a stream, ``counted`` is the table it reads and ``kept`` a list for
    what to unpersist after the run (see ``lookup_join``).
    """
    ctx = match_lookup(matches, stadiums, rivalries)
    r = readings.select("reading_id", "match_id", "event_time", "tickets_sold_pct",
                        "crowd_pressure", "weather_risk", *keep)
    joined = lookup_join(r, ctx, ["match_id"], "reading_id", counted=counted, kept=kept)
    return joined.select(
        "reading_id", "stadium_id", "match_id", "event_time", "tickets_sold_pct",
        "crowd_pressure", "weather_risk", "team_a", "team_b", "phase", "stadium",
        "city", "capacity",
        rivalry_or_default("rivalry_score").alias("rivalry_score"),
        importance_score("phase").alias("importance_score"),
        *keep,
    )


def silver_frame(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The silver context over the whole bronze tables in ``bronze_dir``."""
    return enrich_frame(bronze.readings(spark, bronze_dir), bronze.matches(spark, bronze_dir),
                        bronze.stadiums(spark, bronze_dir), bronze.rivalries(spark, bronze_dir))


def match_context(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per distinct match row, the context every reading of it receives.

    Exact repeated rows of the schedule and rivalry tables count once; a
    match without a rating gets the default rivalry.
    """
    m = bronze.matches(spark, bronze_dir).distinct().select(
        "match_id", "team_a", "team_b", "phase", "stadium_id")
    v = bronze.rivalries(spark, bronze_dir).distinct().select(
        F.col("team_a").alias("r_team_a"), F.col("team_b").alias("r_team_b"), "rivalry_score")
    ctx = m.join(sized(v), (m.team_a == v.r_team_a) & (m.team_b == v.r_team_b), "left")
    return ctx.select("match_id", "team_a", "team_b", "phase", "stadium_id",
                      rivalry_or_default("rivalry_score").alias("rivalry_score"),
                      importance_score("phase").alias("importance_score"))


def build_silver_context(spark: SparkSession, bronze_dir: str, workspace=None) -> DataFrame:
    """Batch silver job: enrich every reading and replace the batch silver
    table. The streamed silver table is a table of its own."""
    from crowdlens.sources.tables import overwrite_table
    from crowdlens.workspace import Workspace

    ws = workspace or Workspace.for_source(spark, bronze_dir)
    return overwrite_table(silver_frame(spark, bronze_dir), ws, "silver", "silver_match_context")


# Reference SQL for the silver context over the bronze tables (DuckDB or
# Spark SQL), used to check ``silver_frame`` and everything built on it.
SILVER_CONTEXT_SQL = """
SELECT r.reading_id, m.stadium_id, r.match_id, r.event_time, r.tickets_sold_pct,
       r.crowd_pressure, r.weather_risk, m.team_a, m.team_b, m.phase,
       s.stadium, s.city, s.capacity,
       COALESCE(v.rivalry_score, CAST(1 AS BIGINT)) AS rivalry_score,
       CAST(CASE WHEN m.phase = 'Final' THEN 1.0 WHEN m.phase = 'Semi' THEN 0.8
                 WHEN m.phase = 'Quarter' THEN 0.6 ELSE 0.4 END AS DOUBLE) AS importance_score
FROM bronze_crowd_stream r
LEFT JOIN bronze_matches m ON r.match_id = m.match_id
LEFT JOIN bronze_stadiums s ON m.stadium_id = s.stadium_id
LEFT JOIN bronze_rivalries v ON m.team_a = v.team_a AND m.team_b = v.team_b
"""

# Reference SQL for the per-match context (distinct schedule and rivalry rows).
MATCH_CONTEXT_SQL = """
WITH m AS (SELECT match_id, team_a, team_b, phase, stadium_id FROM (SELECT DISTINCT * FROM bronze_matches)),
     v AS (SELECT DISTINCT * FROM bronze_rivalries)
SELECT m.match_id, m.team_a, m.team_b, m.phase, m.stadium_id,
       COALESCE(v.rivalry_score, CAST(1 AS BIGINT)) AS rivalry_score,
       CAST(CASE WHEN m.phase = 'Final' THEN 1.0 WHEN m.phase = 'Semi' THEN 0.8
                 WHEN m.phase = 'Quarter' THEN 0.6 ELSE 0.4 END AS DOUBLE) AS importance_score
FROM m LEFT JOIN v ON m.team_a = v.team_a AND m.team_b = v.team_b
"""
