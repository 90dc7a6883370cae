"""Per-match timelines in sensor-time order: moving averages and risk
level transitions, computed on balanced slices (see operators.sequence)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.risk import level_rank, usable_or_null
from crowdlens.operators.sequence import (SLICE, SLICE_SECONDS, rows_before_slice, slice_carry, slice_window,
                                          with_slice)
from crowdlens.plans.gold import gold_frame, with_gold
from crowdlens.plans.readings import dedup_frame
from crowdlens.sources import bronze


def rolling_pressure_frame(readings: DataFrame, window: int = 10, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Moving average of crowd pressure over each reading and the
    ``window - 1`` readings of its match just before it (one row per
    reading id expected)."""
    r = readings.where(F.col("match_id").isNotNull()).select(
        "reading_id", "match_id", "event_time", "crowd_pressure")
    keys, order = ["match_id"], ["event_time", "reading_id"]
    rows, usable = with_slice(r, "event_time", slice_seconds), usable_or_null("crowd_pressure")
    frame = slice_window(keys, order).rowsBetween(-(window - 1), 0)
    within = rows.select(*r.columns, SLICE, F.count(F.lit(1)).over(frame).alias("_rows"), F.count(usable).over(frame).alias("_used"),
                         F.coalesce(F.sum(usable).over(frame), F.lit(0.0)).alias("_sum"))
    within = within.join(rows_before_slice(rows, keys, order, window - 1, usable), [*keys, SLICE])
    # What the slice lacks for a full window comes from the rows before it.
    lacking = F.slice("_earlier", 1, window - F.col("_rows").cast("int"))
    added = F.when(F.col("_rows") < window, F.struct(
        F.size(lacking).alias("rows"), F.size(F.array_compact(lacking)).alias("used"),
        F.aggregate(F.array_compact(lacking), F.lit(0.0), lambda total, x: total + x).alias("sum")))
    out = within.select(*r.columns, "_rows", "_used", "_sum", added.alias("_more"))

    def whole(part: str) -> F.Column:
        return F.col(f"_{part}") + F.coalesce(F.col(f"_more.{part}"), F.lit(0))

    return out.select(*r.columns, whole("rows").cast("int").alias("window_rows"), whole("used").cast("int").alias("used_values"),
                      F.try_divide(whole("sum"), whole("used")).alias("rolling_avg_10"))


def rolling_crowd_pressure(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each match's crowd pressure smoothed over its last ten readings."""
    raw = bronze.readings(spark, bronze_dir)
    deduped = dedup_frame(raw, ("reading_id", "match_id", "event_time", "ingest_time", "crowd_pressure"))
    return rolling_pressure_frame(deduped)


ROLLING_CROWD_PRESSURE_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingest_time) AS rn
                          FROM bronze_crowd_stream) WHERE rn = 1 AND match_id IS NOT NULL)
SELECT reading_id, match_id, event_time, crowd_pressure,
       CAST(COUNT(*) OVER w AS INTEGER) AS window_rows,
       CAST(COUNT(CASE WHEN NOT isnan(crowd_pressure) THEN crowd_pressure END) OVER w AS INTEGER) AS used_values,
       AVG(CASE WHEN NOT isnan(crowd_pressure) THEN crowd_pressure END) OVER w AS rolling_avg_10
FROM d
WINDOW w AS (PARTITION BY match_id ORDER BY event_time, reading_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""


def transitions_frame(gold: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Points where a match's risk level differs from the previous reading's."""
    combos = (gold.where(F.col("match_id").isNotNull())
              .select("match_id", "event_time", "reading_id", "risk_level").distinct()
              .withColumn("_rank", level_rank("risk_level")))
    keys, order = ["match_id"], ["event_time", "reading_id", "_rank"]
    rows = with_slice(combos, "event_time", slice_seconds)
    last = rows.groupBy(*keys, SLICE).agg(F.max(F.struct(*order, "risk_level")).alias("last"))
    carry = slice_carry(last, keys, {"_before": F.last("last.risk_level")})
    prev = F.lag("risk_level").over(slice_window(keys, order))
    out = rows.withColumn("_lag", prev).join(carry, [*keys, SLICE]).withColumn("from_level", F.coalesce("_lag", "_before"))
    return out.where("from_level <> risk_level").select("match_id", "event_time", "reading_id", "from_level",
                      F.col("risk_level").alias("to_level"))


def risk_level_transitions(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each change of a match's risk level from one reading to the next."""
    return transitions_frame(gold_frame(spark, bronze_dir))


RISK_LEVEL_TRANSITIONS_SQL = with_gold("""
, c AS (SELECT DISTINCT match_id, event_time, reading_id, risk_level FROM gold WHERE match_id IS NOT NULL),
o AS (SELECT *, lag(risk_level) OVER (PARTITION BY match_id ORDER BY event_time, reading_id,
                CASE risk_level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END) AS from_level
      FROM c)
SELECT match_id, event_time, reading_id, from_level, risk_level AS to_level
FROM o WHERE from_level IS NOT NULL AND from_level <> risk_level
""")
