"""Jobs over raw crowd readings: de-duplication, validation with quarantine,
arrival lateness, sensor source health, traffic estimates and kick-off
windows.

Joins against the schedule use per-match lookups (a few rows per match)
whose size is checked before broadcasting; counts against the schedule are
first reduced to one row per match with map-side partial aggregation, so a
match carrying a large share of all readings never lands whole in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.risk import usable_or_null
from crowdlens.functions.text import folded
from crowdlens.functions.time import micros_between
from crowdlens.functions.validation import failure_reason
from crowdlens.operators.lookup import sized
from crowdlens.plans.reports import latest_kickoffs
from crowdlens.sources import bronze

READING_COLUMNS = tuple(f.name for f in bronze.SCHEMAS[bronze.READINGS].fields)

# SQL text of the validation rules (DuckDB and Spark SQL), first failing rule wins.
REASON_SQL = """CASE
  WHEN match_id IS NULL THEN 'missing_match'
  WHEN tickets_sold_pct IS NULL OR isnan(tickets_sold_pct) OR tickets_sold_pct < 0 OR tickets_sold_pct > 1 THEN 'bad_tickets'
  WHEN crowd_pressure IS NULL OR isnan(crowd_pressure) OR crowd_pressure < 0 OR crowd_pressure > 1 THEN 'bad_pressure'
  WHEN weather_risk IS NULL OR isnan(weather_risk) OR weather_risk < 0 OR weather_risk > 10 THEN 'bad_weather'
END"""


# -- de-duplication --------------------------------------------------------------------

def dedup_frame(readings: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
    """One row per reading_id: the earliest arrival, with ``columns``.

    ``min(struct(ingest_time, ...))`` per id is an aggregation with map-side
    partial minima; copies of an id with the same arrival time are
    identical, so the choice among them does not matter. Only the requested
    columns travel through the shuffle.
    """
    rest = [c for c in columns if c not in ("reading_id", "ingest_time")]
    best = readings.groupBy("reading_id").agg(F.min(F.struct("ingest_time", *rest)).alias("r"))
    return best.select(*[F.col("reading_id") if c == "reading_id" else F.col(f"r.{c}").alias(c)
                         for c in columns])


def dedup_readings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Keep one row per reading id, dropping gateway re-deliveries."""
    return dedup_frame(bronze.readings(spark, bronze_dir))


DEDUP_READINGS_SQL = """
SELECT reading_id, match_id, event_time, ingest_time, tickets_sold_pct, crowd_pressure,
       weather_risk, source
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingest_time) AS rn
      FROM bronze_crowd_stream)
WHERE rn = 1
"""


# -- validation -------------------------------------------------------------------------

def with_reason(readings: DataFrame) -> DataFrame:
    """Readings with ``reason``: the first failing rule, null when valid."""
    return readings.withColumn("reason", failure_reason())


def quarantine_columns(df: DataFrame) -> DataFrame:
    return df.select("reading_id", "match_id", "ingest_time", "reason")


def quarantine_invalid_readings(spark: SparkSession, bronze_dir: str, workspace=None) -> DataFrame:
    """Split readings into a clean table and a quarantine table with reasons.

    One scan and one write: rows land in a table partitioned by outcome, so
    ``outcome=clean`` is the clean readings table and ``outcome=quarantine``
    the quarantine table. Returns the quarantined rows.
    """
    from crowdlens.workspace import Workspace

    ws = workspace or Workspace.for_source(spark, bronze_dir)
    checked = with_reason(bronze.readings(spark, bronze_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    path = ws.table_path("silver", "validated_readings")
    checked.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return quarantine_columns(spark.read.parquet(path).where(F.col("outcome") == "quarantine"))


def clean_readings(spark: SparkSession, workspace) -> DataFrame:
    """The clean side written by ``quarantine_invalid_readings``."""
    path = workspace.table_path("silver", "validated_readings")
    return spark.read.parquet(path).where(F.col("outcome") == "clean").select(*READING_COLUMNS)


QUARANTINE_INVALID_READINGS_SQL = f"""
SELECT reading_id, match_id, ingest_time, reason
FROM (SELECT *, {REASON_SQL} AS reason FROM bronze_crowd_stream)
WHERE reason IS NOT NULL
"""


def reading_source_health(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per normalised sensor source: readings, invalid readings, last heard."""
    r = with_reason(bronze.readings(spark, bronze_dir))
    return r.groupBy(folded("source").alias("source")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.col("reason")).alias("invalid"),
        F.max("event_time").alias("last_event_time"),
        F.max("ingest_time").alias("last_ingest_time"))


READING_SOURCE_HEALTH_SQL = f"""
SELECT lower(regexp_replace(source, '^\\s+|\\s+$', '', 'g')) AS source, COUNT(*) AS readings,
       COUNT({REASON_SQL}) AS invalid, MAX(event_time) AS last_event_time,
       MAX(ingest_time) AS last_ingest_time
FROM bronze_crowd_stream GROUP BY 1
"""


# -- lateness ----------------------------------------------------------------------------

# Arrival delay buckets (ingest_time - event_time), lower bounds inclusive, in seconds.
DELAY_BUCKETS = (("early", None, 0), ("under_1m", 0, 60), ("1m_to_1h", 60, 3600),
                 ("1h_to_1d", 3600, 86400), ("over_1d", 86400, None))


def late_reading_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Rows, distinct readings and greatest delay per arrival-delay bucket."""
    r = bronze.readings(spark, bronze_dir).withColumn(
        "delay_us", micros_between("ingest_time", "event_time"))
    bucket = None
    for name, low, high in DELAY_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col("delay_us") >= F.lit(low * 1_000_000))
        if high is not None:
            cond = cond & (F.col("delay_us") < F.lit(high * 1_000_000))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    agg = r.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("reading_id").alias("readings"),
        F.max("delay_us").alias("max_us"))
    names = spark.createDataFrame([(b[0],) for b in DELAY_BUCKETS], "bucket string")
    out = names.join(F.broadcast(agg), "bucket", "left")
    return out.select(
        "bucket", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        F.expr("max_us div 1000000").cast("bigint").alias("max_delay_seconds"))


LATE_READING_REPORT_SQL = """
WITH d AS (
  SELECT reading_id, epoch_us(ingest_time) - epoch_us(event_time) AS us FROM bronze_crowd_stream),
b AS (
  SELECT CASE WHEN us < 0 THEN 'early' WHEN us < 60000000 THEN 'under_1m'
              WHEN us < 3600000000 THEN '1m_to_1h' WHEN us < 86400000000 THEN '1h_to_1d'
              ELSE 'over_1d' END AS bucket, reading_id, us FROM d),
agg AS (SELECT bucket, COUNT(*) AS rows, COUNT(DISTINCT reading_id) AS readings, MAX(us) AS max_us
        FROM b GROUP BY bucket)
SELECT n.bucket, COALESCE(agg.rows, 0) AS rows, COALESCE(agg.readings, 0) AS readings,
       CAST(trunc(agg.max_us / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM (VALUES ('early'), ('under_1m'), ('1m_to_1h'), ('1h_to_1d'), ('over_1d')) n(bucket)
LEFT JOIN agg ON agg.bucket = n.bucket
"""


# -- traffic estimates --------------------------------------------------------------------

def approx_distinct_readings_per_match(spark: SparkSession, bronze_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct reading ids per match.

    HyperLogLog sketches that grow with what they hold: most matches have few
    readings, and a sketch of full size takes 13 KB.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.106 / rsd))))  # as a power of two
    r = bronze.readings(spark, bronze_dir).where(F.col("match_id").isNotNull())
    agg = r.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"),
                                    F.hll_sketch_estimate(F.hll_sketch_agg("reading_id", registers)).alias("approx"))
    return agg.select("match_id", "rows", F.least("approx", "rows").alias("approx_readings"))


def approx_heavy_hitter_matches(spark: SparkSession, bronze_dir: str,
                                min_share: float = 0.0075) -> DataFrame:
    """Matches (null is its own group) carrying at least ``min_share`` of all readings.

    Counts per match come from one partially aggregated pass; the total is a
    single scalar. Shares are exact, so with the default threshold every
    group at 1% or more is returned and none under 0.5%.
    """
    r = bronze.readings(spark, bronze_dir).select("match_id")
    total = r.count()
    if total == 0:
        return spark.createDataFrame([], "match_id bigint, est_share double")
    counts = r.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col("n") >= F.lit(min_share * total))
            .select("match_id", (F.col("n") / F.lit(float(total))).alias("est_share")))


# -- kick-off windows -------------------------------------------------------------------------

def pre_kickoff_surge(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Readings in the last 30 minutes before kick-off against the last three hours."""
    r = bronze.readings(spark, bronze_dir).select("match_id", "event_time", "crowd_pressure")
    kick = sized(latest_kickoffs(bronze.matches(spark, bronze_dir)))
    j = r.join(kick, "match_id", "inner").where(
        (F.col("event_time") >= F.col("kickoff") - F.expr("INTERVAL 3 HOURS"))
        & (F.col("event_time") < F.col("kickoff")))
    last30 = F.col("event_time") >= F.col("kickoff") - F.expr("INTERVAL 30 MINUTES")
    agg = j.groupBy("match_id", "kickoff").agg(
        F.count(F.lit(1)).alias("readings_3h"), F.count_if(last30).alias("readings_30m"),
        F.max(F.when(last30, usable_or_null("crowd_pressure"))).alias("peak_pressure_30m"))
    return agg.select("match_id", "kickoff", "readings_3h", "readings_30m",
                      (F.col("readings_30m") / F.col("readings_3h")).alias("surge_share"),
                      "peak_pressure_30m")


PRE_KICKOFF_SURGE_SQL = """
WITH k AS (SELECT match_id, MAX(kickoff) AS kickoff FROM bronze_matches
           WHERE kickoff IS NOT NULL GROUP BY match_id),
j AS (SELECT r.match_id, k.kickoff, r.event_time, r.crowd_pressure,
             r.event_time >= k.kickoff - INTERVAL 30 MINUTE AS last30
      FROM bronze_crowd_stream r JOIN k ON r.match_id = k.match_id
      WHERE r.event_time >= k.kickoff - INTERVAL 3 HOUR AND r.event_time < k.kickoff)
SELECT match_id, kickoff, COUNT(*) AS readings_3h, COUNT(*) FILTER (WHERE last30) AS readings_30m,
       COUNT(*) FILTER (WHERE last30) / COUNT(*) AS surge_share,
       MAX(crowd_pressure) FILTER (WHERE last30 AND NOT isnan(crowd_pressure)) AS peak_pressure_30m
FROM j GROUP BY match_id, kickoff
"""


def off_schedule_readings(spark: SparkSession, bronze_dir: str,
                          max_hours: int = 6) -> DataFrame:
    """Readings more than ``max_hours`` from every kick-off of their match.

    Each match's kick-offs (a few, after reschedules) form a sorted array
    joined to the readings; the nearest one is found with array functions,
    so each reading is examined once without grouping rows back together.
    """
    m = bronze.matches(spark, bronze_dir).where(F.col("kickoff").isNotNull())
    kicks = m.groupBy("match_id").agg(F.array_sort(F.collect_set("kickoff")).alias("kicks"))
    r = bronze.readings(spark, bronze_dir).select("reading_id", "match_id", "event_time")
    j = r.join(sized(kicks), "match_id", "inner")
    dist = F.transform("kicks", lambda k: F.abs(F.unix_micros("event_time") - F.unix_micros(k)))
    j = j.withColumn("best_us", F.array_min(dist))
    nearest = F.filter("kicks", lambda k: F.abs(F.unix_micros("event_time") - F.unix_micros(k))
                       == F.col("best_us"))[0]
    out = j.where(F.col("best_us") > F.lit(max_hours * 3_600_000_000)).withColumn(
        "nearest_kickoff", nearest)
    offset = F.expr("(unix_micros(event_time) - unix_micros(nearest_kickoff)) div 60000000")
    return out.select("reading_id", "match_id", "event_time", "nearest_kickoff",
                      offset.cast("bigint").alias("offset_minutes"))


OFF_SCHEDULE_READINGS_SQL = """
WITH k AS (SELECT DISTINCT match_id, kickoff FROM bronze_matches WHERE kickoff IS NOT NULL),
r AS (SELECT row_number() OVER () AS rid, reading_id, match_id, event_time FROM bronze_crowd_stream),
c AS (SELECT r.rid, r.reading_id, r.match_id, r.event_time, k.kickoff,
             abs(epoch_us(r.event_time) - epoch_us(k.kickoff)) AS d
      FROM r JOIN k ON r.match_id = k.match_id),
best AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d, kickoff) AS rn FROM c)
SELECT reading_id, match_id, event_time, kickoff AS nearest_kickoff,
       CAST(trunc((epoch_us(event_time) - epoch_us(kickoff)) / 60000000.0) AS BIGINT) AS offset_minutes
FROM best WHERE rn = 1 AND d > 6 * 3600000000
"""


def _readings_per_match(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Reading rows per match_id (null included): tiny after partial aggregation."""
    return (bronze.readings(spark, bronze_dir).groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("reading_rows")))


def silent_matches(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Scheduled matches without a single sensor reading."""
    m = bronze.matches(spark, bronze_dir).groupBy("match_id").agg(
        F.max("kickoff").alias("kickoff"), F.min("stadium_id").alias("stadium_id"))
    heard = bronze.readings(spark, bronze_dir).where(F.col("match_id").isNotNull()).select(
        "match_id").distinct()
    return m.join(heard, "match_id", "left_anti")


SILENT_MATCHES_SQL = """
SELECT match_id, MAX(kickoff) AS kickoff, MIN(stadium_id) AS stadium_id
FROM bronze_matches m
WHERE NOT EXISTS (SELECT 1 FROM bronze_crowd_stream r WHERE r.match_id = m.match_id)
GROUP BY match_id
"""


def unmatched_readings(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Readings that lose context in enrichment, per reason (always three rows)."""
    m = bronze.matches(spark, bronze_dir)
    s = bronze.stadiums(spark, bronze_dir).select("stadium_id").distinct().withColumn(
        "s_found", F.lit(True))
    v = bronze.rivalries(spark, bronze_dir).select("team_a", "team_b").distinct().withColumn(
        "v_found", F.lit(True))
    flags = (m.join(sized(s), "stadium_id", "left").join(sized(v), ["team_a", "team_b"], "left")
             .groupBy("match_id").agg(
                 F.max(F.coalesce("s_found", F.lit(False))).alias("has_stadium"),
                 F.max(F.coalesce("v_found", F.lit(False))).alias("has_rivalry")))
    per_match = _readings_per_match(spark, bronze_dir).join(sized(flags), "match_id", "left")
    reasons = F.filter(F.array(
        F.when(F.col("has_stadium").isNull(), F.lit("no_match")),
        F.when(F.col("has_stadium") == F.lit(False), F.lit("no_stadium")),
        F.when(F.col("has_rivalry") == F.lit(False), F.lit("no_rivalry"))), lambda x: x.isNotNull())
    exploded = per_match.select(F.explode(reasons).alias("reason"), "match_id", "reading_rows")
    agg = exploded.groupBy("reason").agg(F.sum("reading_rows").alias("reading_rows"),
                                         F.count("match_id").alias("distinct_match_ids"))
    names = spark.createDataFrame([("no_match",), ("no_stadium",), ("no_rivalry",)], "reason string")
    out = names.join(F.broadcast(agg), "reason", "left")
    return out.select("reason", F.coalesce("reading_rows", F.lit(0)).cast("bigint").alias("reading_rows"),
                      F.coalesce("distinct_match_ids", F.lit(0)).cast("bigint").alias("distinct_match_ids"))


UNMATCHED_READINGS_SQL = """
WITH flags AS (
  SELECT m.match_id,
         bool_or(EXISTS (SELECT 1 FROM bronze_stadiums s WHERE s.stadium_id = m.stadium_id)) AS has_stadium,
         bool_or(EXISTS (SELECT 1 FROM bronze_rivalries v WHERE v.team_a = m.team_a AND v.team_b = m.team_b)) AS has_rivalry
  FROM bronze_matches m GROUP BY m.match_id),
r AS (SELECT r.match_id, f.has_stadium, f.has_rivalry
      FROM bronze_crowd_stream r LEFT JOIN flags f ON r.match_id = f.match_id),
tagged AS (
  SELECT 'no_match' AS reason, match_id FROM r WHERE has_stadium IS NULL
  UNION ALL SELECT 'no_stadium', match_id FROM r WHERE has_stadium = false
  UNION ALL SELECT 'no_rivalry', match_id FROM r WHERE has_rivalry = false)
SELECT n.reason, COUNT(t.reason) AS reading_rows, COUNT(DISTINCT t.match_id) AS distinct_match_ids
FROM (VALUES ('no_match'), ('no_stadium'), ('no_rivalry')) n(reason)
LEFT JOIN tagged t ON t.reason = n.reason GROUP BY n.reason
"""


# -- sensor gates -------------------------------------------------------------------------------

# Gateway source paths name a site, a gate and a sensor: 'PCL-gate-07/sensor-003'.
SOURCE_PATTERN = r"(?i)^([a-z]+)-gate-([0-9]+)/sensor-([0-9]+)$"
CROWDED_PRESSURE = 0.9


def gate_pressure_hotspots(spark: SparkSession, bronze_dir: str,
                           crowded: float = CROWDED_PRESSURE) -> DataFrame:
    """Per sensor site and gate: readings, sensors, peak pressure and how
    often pressure reached the crowded mark, to send stewards to the gates
    that fill first. Sources that are not gate sensor paths (diagnostic
    strings, empty or missing) are left out."""
    r = bronze.readings(spark, bronze_dir).select(
        F.regexp_replace("source", r"^\s+|\s+$", "").alias("path"), "crowd_pressure")
    parsed = r.where(F.col("path").rlike(SOURCE_PATTERN)).select(
        F.upper(F.regexp_extract("path", SOURCE_PATTERN, 1)).alias("site"),
        F.regexp_extract("path", SOURCE_PATTERN, 2).cast("int").alias("gate"),
        F.regexp_extract("path", SOURCE_PATTERN, 3).cast("int").alias("sensor"),
        usable_or_null("crowd_pressure").alias("pressure"))
    agg = parsed.groupBy("site", "gate").agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("sensor").alias("sensors"),
        F.max("pressure").alias("peak_pressure"),
        F.count_if(F.col("pressure") >= F.lit(crowded)).alias("crowded_readings"))
    return agg.withColumn("crowded_share", F.col("crowded_readings") / F.col("readings"))


GATE_PRESSURE_HOTSPOTS_SQL = """
WITH r AS (SELECT regexp_replace(source, '^\\s+|\\s+$', '', 'g') AS path, crowd_pressure
           FROM bronze_crowd_stream),
p AS (SELECT upper(regexp_extract(path, '^([a-zA-Z]+)-[gG][aA][tT][eE]-([0-9]+)/[sS][eE][nN][sS][oO][rR]-([0-9]+)$', 1)) AS site,
             CAST(regexp_extract(path, '^([a-zA-Z]+)-[gG][aA][tT][eE]-([0-9]+)/[sS][eE][nN][sS][oO][rR]-([0-9]+)$', 2) AS INTEGER) AS gate,
             CAST(regexp_extract(path, '^([a-zA-Z]+)-[gG][aA][tT][eE]-([0-9]+)/[sS][eE][nN][sS][oO][rR]-([0-9]+)$', 3) AS INTEGER) AS sensor,
             CASE WHEN isnan(crowd_pressure) THEN NULL ELSE crowd_pressure END AS pressure
      FROM r WHERE regexp_matches(path, '^([a-zA-Z]+)-[gG][aA][tT][eE]-([0-9]+)/[sS][eE][nN][sS][oO][rR]-([0-9]+)$'))
SELECT site, gate, COUNT(*) AS readings, COUNT(DISTINCT sensor) AS sensors, MAX(pressure) AS peak_pressure,
       COUNT(*) FILTER (WHERE pressure >= 0.9) AS crowded_readings,
       COUNT(*) FILTER (WHERE pressure >= 0.9) / COUNT(*) AS crowded_share
FROM p GROUP BY site, gate
"""
