"""Gold: every silver row scored with the weighted risk formula and level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.functions.risk import GOLD_PROFILE, STORM_PROFILE, RiskProfile, risk_level, risk_score
from crowdlens.plans.silver import SILVER_COLUMNS, SILVER_CONTEXT_SQL, silver_frame

GOLD_COLUMNS = SILVER_COLUMNS + ("risk_score", "risk_level")


def score_frame(silver: DataFrame, profile: RiskProfile = GOLD_PROFILE) -> DataFrame:
    """Add ``risk_score`` and ``risk_level``; row-wise, so batch or stream."""
    return (silver.withColumn("risk_score", risk_score(profile))
            .withColumn("risk_level", risk_level("risk_score", profile)))


def gold_frame(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The gold risk rows over the whole bronze tables (not written)."""
    return score_frame(silver_frame(spark, bronze_dir))


def compute_gold_risk(spark: SparkSession, bronze_dir: str, workspace=None) -> DataFrame:
    """Batch gold job: score all silver rows and replace the gold table whole."""
    from crowdlens.sources.tables import overwrite_table
    from crowdlens.workspace import Workspace

    ws = workspace or Workspace.for_source(spark, bronze_dir)
    return overwrite_table(gold_frame(spark, bronze_dir), ws, "gold", "gold_match_risk")


def distinct_gold_rows(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Collapse exact repeated gold rows (null equals null, NaN equals NaN).

    A hash aggregate with map-side partial distinct, so repeats are merged
    before the shuffle.
    """
    return gold_frame(spark, bronze_dir).distinct()


def reweighted_frame(silver: DataFrame, profile: RiskProfile) -> DataFrame:
    scored = silver.select(
        "reading_id", "match_id", "event_time",
        risk_score(profile).alias("score"),
        risk_score(GOLD_PROFILE).alias("gold_score"))
    return scored.select(
        "reading_id", "match_id", "event_time", "score",
        risk_level("score", profile).alias("level"),
        risk_level("gold_score", GOLD_PROFILE).alias("gold_level"))


def reweighted_risk_levels(spark: SparkSession, bronze_dir: str,
                           profile: RiskProfile = STORM_PROFILE) -> DataFrame:
    """Re-score every silver row under another policy, next to the gold level."""
    return reweighted_frame(silver_frame(spark, bronze_dir), profile)


def _rounded_sql(raw: str) -> str:
    """Round half up on the double's shortest decimal text, keeping NaN."""
    return (f"CASE WHEN isnan({raw}) THEN {raw} ELSE CAST(round(CAST(CAST({raw} AS VARCHAR) "
            f"AS DECIMAL(38, 20)), 2) AS DOUBLE) END")


def _score_sql(p: RiskProfile) -> str:
    raw = (f"(tickets_sold_pct * {p.tickets!r}e0 + crowd_pressure * {p.pressure!r}e0"
           f" + (weather_risk / {p.weather_scale!r}e0) * {p.weather!r}e0"
           f" + (rivalry_score / {p.rivalry_scale!r}e0) * {p.rivalry!r}e0"
           f" + importance_score * {p.importance!r}e0)")
    return _rounded_sql(raw)


def _level_sql(score: str, p: RiskProfile) -> str:
    return (f"CASE WHEN {score} < {p.low_below!r}e0 THEN 'Low' "
            f"WHEN {score} < {p.medium_below!r}e0 THEN 'Medium' ELSE 'High' END")


# Reference SQL for the gold risk table, over the silver reference SQL.
GOLD_RISK_SQL = f"""
SELECT *, {_level_sql('risk_score', GOLD_PROFILE)} AS risk_level
FROM (SELECT *, {_score_sql(GOLD_PROFILE)} AS risk_score FROM ({SILVER_CONTEXT_SQL}) silver) scored
"""


def with_gold(query: str) -> str:
    """Prefix a query over a ``gold`` relation with the gold reference SQL."""
    return f"WITH gold AS ({GOLD_RISK_SQL})\n{query}"


DISTINCT_GOLD_ROWS_SQL = with_gold("SELECT DISTINCT * FROM gold")

REWEIGHTED_RISK_LEVELS_SQL = f"""
WITH s AS ({SILVER_CONTEXT_SQL}),
scored AS (SELECT reading_id, match_id, event_time,
                  {_score_sql(STORM_PROFILE)} AS score, {_score_sql(GOLD_PROFILE)} AS gold_score
           FROM s)
SELECT reading_id, match_id, event_time, score, {_level_sql('score', STORM_PROFILE)} AS level,
       {_level_sql('gold_score', GOLD_PROFILE)} AS gold_level
FROM scored
"""
