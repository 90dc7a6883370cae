"""Streams over raw readings: validation into clean and quarantine tables,
re-delivery removal, hourly match windows and activity sessions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from crowdlens.functions.risk import usable_or_null
from crowdlens.functions.time import utc_day
from crowdlens.plans.readings import READING_COLUMNS, dedup_frame, quarantine_columns, with_reason
from crowdlens.sources import bronze
from crowdlens.streaming.medallion import struct_of, readings_stream
from crowdlens.streaming.runner import RunResult, run_append, run_foreach_batch
from crowdlens.streaming.tables import BatchTable, StreamTable
from crowdlens.workspace import Workspace

# Copies of a reading arrive well within this much event time of each other,
# and no reading arrives this late; it bounds all reading-stream state.
ALLOWED_LATENESS = "4 days"

QUARANTINE_SCHEMA = struct_of([("reading_id", "long"), ("match_id", "long"),
                             ("ingest_time", "timestamp"), ("reason", "string")])


# -- validation -------------------------------------------------------------------------------

def clean_stream_table(ws: Workspace) -> BatchTable:
    return BatchTable(ws, "silver", "clean_readings_live")


def quarantine_stream_table(ws: Workspace) -> BatchTable:
    return BatchTable(ws, "silver", "quarantined_readings_live")


def stream_quarantine_readings(ws: Workspace, max_files: int | None = None) -> RunResult:
    """Route new readings to the clean or the quarantine table, one checkpoint
    covering both: each micro-batch writes both sides under its batch id."""
    clean, bad = clean_stream_table(ws), quarantine_stream_table(ws)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = with_reason(batch).persist()
        try:
            clean.write(checked.where(F.col("reason").isNull()).select(*READING_COLUMNS), batch_id)
            bad.write(quarantine_columns(checked.where(F.col("reason").isNotNull())), batch_id)
        finally:
            checked.unpersist()

    return run_foreach_batch(readings_stream(ws, max_files), clean, handle)


def read_quarantine(ws: Workspace) -> DataFrame:
    return quarantine_stream_table(ws).read(QUARANTINE_SCHEMA)


def read_clean(ws: Workspace) -> DataFrame:
    return clean_stream_table(ws).read(bronze.SCHEMAS[bronze.READINGS])


# -- re-deliveries ------------------------------------------------------------------------------

READING_SCHEMA = bronze.SCHEMAS[bronze.READINGS]


def dedup_stream_table(ws: Workspace) -> BatchTable:
    return BatchTable(ws, "silver", "readings_deduplicated")


def stream_dedup_readings(ws: Workspace, max_files: int | None = None) -> RunResult:
    """Append each reading id the first time it is seen, across runs.

    Copies of a reading carry the same event time, so the sink itself is the
    memory of seen ids: each micro-batch keeps its earliest copy per id
    (a partially aggregated ``min(struct)``), drops ids the sink already
    holds for the same event time, and appends the rest under its batch id.
    The sink is partitioned by event day, so the lookup reads only the days
    the batch spans, never more than the batch's event-time range.
    """
    table = dedup_stream_table(ws)
    layout = StructType([*READING_SCHEMA.fields, StructField("event_day", DateType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = dedup_frame(batch).withColumn("event_day", utc_day("event_time")).persist()
        try:
            days = [r[0] for r in firsts.select("event_day").distinct().collect()]
            seen = (table.batches(layout).where((F.col("batch_id") < batch_id) & F.col("event_day").isin(days))
                    .select("reading_id", "event_time"))
            table.write(firsts.join(seen, ["reading_id", "event_time"], "left_anti"), batch_id, ["event_day"])
        finally:
            firsts.unpersist()

    return run_foreach_batch(readings_stream(ws, max_files), table, handle)


def read_dedup(ws: Workspace) -> DataFrame:
    return dedup_stream_table(ws).read(READING_SCHEMA)


# -- event-time windows ---------------------------------------------------------------------------

HOURLY_SCHEMA = struct_of([("match_id", "long"), ("window_start", "timestamp"), ("window_end", "timestamp"),
                         ("readings", "long"), ("peak_pressure", "double"), ("mean_tickets", "double")])
SESSION_SCHEMA = struct_of([("match_id", "long"), ("session_start", "timestamp"),
                          ("session_end", "timestamp"), ("readings", "long"), ("peak_pressure", "double")])


def hourly_frame(readings: DataFrame) -> DataFrame:
    r = readings.where(F.col("match_id").isNotNull())
    agg = r.groupBy("match_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(usable_or_null("crowd_pressure")).alias("peak_pressure"),
        F.avg(usable_or_null("tickets_sold_pct")).alias("mean_tickets"))
    return agg.select("match_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "readings", "peak_pressure", "mean_tickets")


def sessions_frame(readings: DataFrame, gap: str = "30 minutes") -> DataFrame:
    r = readings.where(F.col("match_id").isNotNull())
    agg = r.groupBy("match_id", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.max(usable_or_null("crowd_pressure")).alias("peak_pressure"))
    return agg.select("match_id", F.col("s.start").alias("session_start"),
                      F.col("s.end").alias("session_end"), "readings", "peak_pressure")


def hourly_table(ws: Workspace) -> StreamTable:
    return StreamTable(ws, "gold", "hourly_match_risk")


def sessions_table(ws: Workspace) -> StreamTable:
    return StreamTable(ws, "gold", "match_risk_sessions")


def _end_path(ws: Workspace) -> str:
    return ws.stream_path("bronze", "end_of_input")


def end_input(ws: Workspace) -> None:
    """Declare that no more readings will come.

    The next run of the window and session streams then writes everything that
    is still open. The declaration is one row far in the future: it moves the
    watermark past every real reading, and its own window never closes.
    """
    row = [(-1, -1, datetime(9000, 1, 1), datetime(9000, 1, 1), None, None, None, None)]
    ws.spark.createDataFrame(row, READING_SCHEMA).write.mode("overwrite").parquet(_end_path(ws))


def _timed_readings(ws: Workspace, max_files: int | None) -> DataFrame:
    """New readings, and the end of input once it is declared, under one watermark."""
    ws.mkdirs(_end_path(ws))
    end = ws.spark.readStream.schema(READING_SCHEMA).parquet(_end_path(ws))
    return readings_stream(ws, max_files).unionByName(end).withWatermark("event_time", ALLOWED_LATENESS)


def stream_hourly_match_risk(ws: Workspace, max_files: int | None = None) -> RunResult:
    """Hourly tumbling windows per match, each appended once when final: the
    watermark is past its end by the allowed lateness, or the input has ended."""
    return run_append(hourly_frame(_timed_readings(ws, max_files)), hourly_table(ws))


def stream_match_risk_sessions(ws: Workspace, max_files: int | None = None) -> RunResult:
    """Activity sessions per match (30 quiet minutes close one), appended once
    closed or when the input has ended."""
    return run_append(sessions_frame(_timed_readings(ws, max_files)), sessions_table(ws))


def read_hourly(ws: Workspace) -> DataFrame:
    return hourly_table(ws).read(HOURLY_SCHEMA)


def read_sessions(ws: Workspace) -> DataFrame:
    return sessions_table(ws).read(SESSION_SCHEMA)


# Check SQL: the final hourly windows and sessions over all readings, as the
# stream leaves them once every window has closed.
HOURLY_MATCH_RISK_SQL = """
SELECT match_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end, COUNT(*) AS readings,
       MAX(crowd_pressure) FILTER (WHERE NOT isnan(crowd_pressure)) AS peak_pressure,
       AVG(tickets_sold_pct) FILTER (WHERE NOT isnan(tickets_sold_pct)) AS mean_tickets
FROM bronze_crowd_stream WHERE match_id IS NOT NULL GROUP BY 1, 2
"""

MATCH_RISK_SESSIONS_SQL = """
WITH r AS (SELECT match_id, event_time, crowd_pressure,
                  lag(event_time) OVER (PARTITION BY match_id ORDER BY event_time) AS prev
           FROM bronze_crowd_stream WHERE match_id IS NOT NULL),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR event_time - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY match_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid
      FROM r)
SELECT match_id, MIN(event_time) AS session_start, MAX(event_time) + INTERVAL 30 MINUTE AS session_end,
       COUNT(*) AS readings, MAX(crowd_pressure) FILTER (WHERE NOT isnan(crowd_pressure)) AS peak_pressure
FROM s GROUP BY match_id, sid
"""
