"""Reports over the gold risk table: level distributions, per-match,
per-stadium, per-phase and per-team risk, alerts and score profiles.

Every report is a hash aggregation with map-side partial aggregation, so a
match holding a large share of all readings is pre-aggregated in every task
before the shuffle and never gathered whole into one task. Each ``*_frame``
function takes the gold (or silver) DataFrame; the job of the same name
reads the bronze tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.risk import importance_score, is_usable, level_rank, usable_or_null
from crowdlens.functions.text import trimmed
from crowdlens.functions.time import micros_between, utc_day, utc_hour_start
from crowdlens.operators.lookup import sized
from crowdlens.plans.gold import gold_frame, with_gold
from crowdlens.plans.silver import SILVER_CONTEXT_SQL, silver_frame
from crowdlens.sources import bronze


def _count_level(level: str) -> F.Column:
    return F.count_if(F.col("risk_level") == F.lit(level))


def _usable_score() -> F.Column:
    return usable_or_null("risk_score")


# -- level distributions -------------------------------------------------------

def risk_level_counts_frame(gold: DataFrame) -> DataFrame:
    """Exactly three rows, Low, Medium and High, with counts and shares."""
    totals = gold.agg(_count_level("Low").alias("low"), _count_level("Medium").alias("medium"),
                      _count_level("High").alias("high"), F.count(F.lit(1)).alias("total"))
    stacked = totals.selectExpr(
        "stack(3, 'Low', low, 'Medium', medium, 'High', high) AS (risk_level, readings)", "total")
    return stacked.select("risk_level", "readings",
                          F.try_divide("readings", "total").alias("share"))


def risk_level_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Headline distribution of gold readings over Low, Medium and High."""
    return risk_level_counts_frame(gold_frame(spark, bronze_dir))


RISK_LEVEL_COUNTS_SQL = with_gold("""
SELECT l.risk_level, COUNT(g.risk_level) AS readings,
       COUNT(g.risk_level) / (SELECT COUNT(*) FROM gold) AS share
FROM (VALUES ('Low'), ('Medium'), ('High')) l(risk_level)
LEFT JOIN gold g ON g.risk_level = l.risk_level
GROUP BY l.risk_level
""")


def daily_level_counts(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Readings per UTC day and risk level, for trend dashboards."""
    g = gold_frame(spark, bronze_dir)
    return (g.groupBy(utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), _count_level("Low").alias("low"),
                 _count_level("Medium").alias("medium"), _count_level("High").alias("high")))


DAILY_LEVEL_COUNTS_SQL = with_gold("""
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE risk_level = 'Low') AS low,
       COUNT(*) FILTER (WHERE risk_level = 'Medium') AS medium,
       COUNT(*) FILTER (WHERE risk_level = 'High') AS high
FROM gold GROUP BY 1
""")


# -- per match -------------------------------------------------------------------

def match_risk_summary(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per match: readings, scored readings, mean and peak score, High share."""
    g = gold_frame(spark, bronze_dir).where(F.col("match_id").isNotNull())
    agg = g.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(_usable_score()).alias("scored"),
        F.avg(_usable_score()).alias("avg_score"),
        F.max(_usable_score()).alias("max_score"),
        _count_level("High").alias("high_readings"))
    return agg.withColumn("high_share", F.col("high_readings") / F.col("readings"))


MATCH_RISK_SUMMARY_SQL = with_gold("""
SELECT match_id, COUNT(*) AS readings,
       COUNT(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS scored,
       AVG(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS avg_score,
       MAX(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS max_score,
       COUNT(*) FILTER (WHERE risk_level = 'High') AS high_readings,
       COUNT(*) FILTER (WHERE risk_level = 'High') / COUNT(*) AS high_share
FROM gold WHERE match_id IS NOT NULL GROUP BY match_id
""")


def latest_risk_frame(gold: DataFrame) -> DataFrame:
    """Per match, the newest reading by (event_time, reading_id, level).

    One ``max(struct(...))`` aggregation: partial maxima per task, merged
    after the shuffle, so arrival order and skew play no part.
    """
    g = gold.where(F.col("match_id").isNotNull())
    best = g.groupBy("match_id").agg(F.max(F.struct(
        F.col("event_time"), F.col("reading_id"), level_rank("risk_level").alias("rank"),
        _usable_score().alias("score"), F.col("risk_level"))).alias("b"))
    return best.select("match_id", F.col("b.event_time").alias("latest_event_time"),
                       F.col("b.reading_id").alias("reading_id"),
                       F.col("b.score").alias("risk_score"), F.col("b.risk_level").alias("risk_level"))


def latest_risk_per_match(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each match's current risk: the level of its most recent reading."""
    return latest_risk_frame(gold_frame(spark, bronze_dir))


LATEST_RISK_PER_MATCH_SQL = with_gold("""
, ranked AS (
  SELECT match_id, event_time, reading_id, risk_level,
         CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END AS score,
         row_number() OVER (PARTITION BY match_id ORDER BY event_time DESC, reading_id DESC,
             CASE risk_level WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END DESC,
             CASE WHEN isnan(risk_score) THEN NULL ELSE risk_score END DESC NULLS LAST) AS rn
  FROM gold WHERE match_id IS NOT NULL)
SELECT match_id, event_time AS latest_event_time, reading_id, score AS risk_score, risk_level
FROM ranked WHERE rn = 1
""")


def first_high_frame(gold: DataFrame) -> DataFrame:
    """Per match, the first High reading by (event_time, reading_id)."""
    high = gold.where(F.col("match_id").isNotNull() & (F.col("risk_level") == "High"))
    agg = high.groupBy("match_id").agg(
        F.min(F.struct("event_time", "reading_id")).alias("first"),
        F.count(F.lit(1)).alias("high_rows"))
    return agg.select("match_id", F.col("first.event_time").alias("first_high_time"),
                      F.col("first.reading_id").alias("reading_id"), "high_rows")


def first_high_risk_alert(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """One alert per match at its first reading rated High."""
    return first_high_frame(gold_frame(spark, bronze_dir))


FIRST_HIGH_RISK_ALERT_SQL = with_gold("""
, high AS (SELECT * FROM gold WHERE match_id IS NOT NULL AND risk_level = 'High'),
firsts AS (SELECT match_id, MIN(event_time) AS first_high_time, COUNT(*) AS high_rows
           FROM high GROUP BY match_id)
SELECT f.match_id, f.first_high_time,
       (SELECT MIN(h.reading_id) FROM high h
        WHERE h.match_id = f.match_id AND h.event_time = f.first_high_time) AS reading_id,
       f.high_rows
FROM firsts f
""")


def top_risky_matches(spark: SparkSession, bronze_dir: str, top: int = 10) -> DataFrame:
    """The ten matches with the most High readings (top-k, not a full sort)."""
    g = gold_frame(spark, bronze_dir).where(F.col("match_id").isNotNull())
    per_match = g.groupBy("match_id").agg(_count_level("High").alias("high_readings"),
                                          F.max(_usable_score()).alias("max_score"))
    order = [F.desc("high_readings"), F.desc_nulls_last("max_score"), F.asc("match_id")]
    best = per_match.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "match_id", "high_readings", "max_score")


TOP_RISKY_MATCHES_SQL = with_gold("""
, per_match AS (
  SELECT match_id, COUNT(*) FILTER (WHERE risk_level = 'High') AS high_readings,
         MAX(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS max_score
  FROM gold WHERE match_id IS NOT NULL GROUP BY match_id)
SELECT CAST(row_number() OVER (ORDER BY high_readings DESC, max_score DESC NULLS LAST, match_id) AS INTEGER) AS rank,
       match_id, high_readings, max_score
FROM per_match
ORDER BY high_readings DESC, max_score DESC NULLS LAST, match_id
LIMIT 10
""")


# -- per phase, stadium, rivalry, team ------------------------------------------------

def phase_risk_profile(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Readings, level counts and mean score per recorded phase value."""
    g = gold_frame(spark, bronze_dir)
    agg = g.groupBy("phase").agg(
        F.count(F.lit(1)).alias("readings"), _count_level("Low").alias("low"),
        _count_level("Medium").alias("medium"), _count_level("High").alias("high"),
        F.avg(_usable_score()).alias("avg_score"))
    return agg.select("phase", importance_score("phase").alias("importance_score"),
                      "readings", "low", "medium", "high", "avg_score")


PHASE_RISK_PROFILE_SQL = with_gold("""
SELECT phase,
       CAST(CASE WHEN phase = 'Final' THEN 1.0 WHEN phase = 'Semi' THEN 0.8
                 WHEN phase = 'Quarter' THEN 0.6 ELSE 0.4 END AS DOUBLE) AS importance_score,
       COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE risk_level = 'Low') AS low,
       COUNT(*) FILTER (WHERE risk_level = 'Medium') AS medium,
       COUNT(*) FILTER (WHERE risk_level = 'High') AS high,
       AVG(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS avg_score
FROM gold GROUP BY phase
""")


def stadium_daily_risk(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per stadium and UTC day: readings, High readings, matches, peak score."""
    g = gold_frame(spark, bronze_dir).where(F.col("stadium_id").isNotNull())
    return g.groupBy("stadium_id", utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), _count_level("High").alias("high_readings"),
        F.count_distinct("match_id").alias("matches"), F.max(_usable_score()).alias("max_score"))


STADIUM_DAILY_RISK_SQL = with_gold("""
SELECT stadium_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE risk_level = 'High') AS high_readings,
       COUNT(DISTINCT match_id) AS matches,
       MAX(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS max_score
FROM gold WHERE stadium_id IS NOT NULL GROUP BY 1, 2
""")


def rivalry_risk_effect(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Readings, mean score and High share per rivalry score."""
    g = gold_frame(spark, bronze_dir)
    agg = g.groupBy("rivalry_score").agg(F.count(F.lit(1)).alias("readings"),
                                         F.avg(_usable_score()).alias("avg_score"),
                                         _count_level("High").alias("high"))
    return agg.select("rivalry_score", "readings", "avg_score",
                      (F.col("high") / F.col("readings")).alias("high_share"))


RIVALRY_RISK_EFFECT_SQL = with_gold("""
SELECT rivalry_score, COUNT(*) AS readings,
       AVG(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS avg_score,
       COUNT(*) FILTER (WHERE risk_level = 'High') / COUNT(*) AS high_share
FROM gold GROUP BY rivalry_score
""")


def team_risk_ranking(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Teams ranked by the mean risk of readings at their matches."""
    g = gold_frame(spark, bronze_dir)
    teams = g.select(F.explode(F.array_distinct(F.array("team_a", "team_b"))).alias("team"),
                     "risk_score", "risk_level").where(F.col("team").isNotNull())
    agg = teams.groupBy("team").agg(F.count(F.lit(1)).alias("readings"),
                                    F.avg(_usable_score()).alias("avg_score"),
                                    _count_level("High").alias("high_readings"))
    # One row per team name: the ranking window sorts a table of team names only.
    ranked = agg.withColumn("rank", F.rank().over(Window.orderBy(F.desc_nulls_last("avg_score"))))
    return ranked.select("team", "readings", "avg_score", "high_readings",
                         F.col("rank").cast("int").alias("rank"))


TEAM_RISK_RANKING_SQL = with_gold("""
, teams AS (
  SELECT team_a AS team, risk_score, risk_level FROM gold WHERE team_a IS NOT NULL
  UNION ALL
  SELECT team_b, risk_score, risk_level FROM gold
  WHERE team_b IS NOT NULL AND team_b IS DISTINCT FROM team_a),
agg AS (
  SELECT team, COUNT(*) AS readings,
         AVG(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS avg_score,
         COUNT(*) FILTER (WHERE risk_level = 'High') AS high_readings
  FROM teams GROUP BY team)
SELECT team, readings, avg_score, high_readings,
       CAST(rank() OVER (ORDER BY avg_score DESC NULLS LAST) AS INTEGER) AS rank
FROM agg
""")


# -- score profiles ------------------------------------------------------------------

def risk_score_histogram(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Scored readings per 0.05-wide score bucket."""
    g = gold_frame(spark, bronze_dir).where(is_usable("risk_score"))
    k = F.floor(F.round(F.col("risk_score") * F.lit(100.0)).cast("bigint") / F.lit(5))
    agg = g.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("readings"))
    low = (F.col("k") * F.lit(5)) / F.lit(100)
    return agg.select(low.alias("bucket_low"), (low + F.lit(0.05)).alias("bucket_high"), "readings")


RISK_SCORE_HISTOGRAM_SQL = with_gold("""
, b AS (SELECT CAST(floor(CAST(round(risk_score * 100.0) AS BIGINT) / 5) AS BIGINT) AS k
        FROM gold WHERE risk_score IS NOT NULL AND NOT isnan(risk_score))
SELECT (k * 5) / 100 AS bucket_low, (k * 5) / 100 + 0.05e0 AS bucket_high, COUNT(*) AS readings
FROM b GROUP BY k
""")


def latest_kickoffs(matches: DataFrame) -> DataFrame:
    """Per match id, the greatest non-null kickoff (a rescheduled match keeps the latest)."""
    return (matches.where(F.col("kickoff").isNotNull())
            .groupBy("match_id").agg(F.max("kickoff").alias("kickoff")))


def risk_by_kickoff_offset(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Readings, mean score and High share per 15-minute offset from kick-off."""
    g = gold_frame(spark, bronze_dir)
    kick = sized(latest_kickoffs(bronze.matches(spark, bronze_dir)))
    j = g.join(kick, "match_id", "inner")
    bucket = F.floor(micros_between("event_time", "kickoff") / F.lit(900_000_000)) * F.lit(15)
    agg = j.groupBy(bucket.cast("bigint").alias("bucket_start_min")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg(_usable_score()).alias("avg_score"),
        _count_level("High").alias("high"))
    return agg.select("bucket_start_min", "readings", "avg_score",
                      (F.col("high") / F.col("readings")).alias("high_share"))


RISK_BY_KICKOFF_OFFSET_SQL = with_gold("""
, k AS (SELECT match_id, MAX(kickoff) AS kickoff FROM bronze_matches
        WHERE kickoff IS NOT NULL GROUP BY match_id),
j AS (SELECT g.*, CAST(floor((epoch_us(g.event_time) - epoch_us(k.kickoff)) / 900000000.0) * 15 AS BIGINT) AS b
      FROM gold g JOIN k ON g.match_id = k.match_id)
SELECT b AS bucket_start_min, COUNT(*) AS readings,
       AVG(risk_score) FILTER (WHERE NOT isnan(risk_score)) AS avg_score,
       COUNT(*) FILTER (WHERE risk_level = 'High') / COUNT(*) AS high_share
FROM j GROUP BY b
""")


def approx_risk_score_quantiles_by_phase(spark: SparkSession, bronze_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 95th percentile of scores per recorded phase (a mergeable sketch)."""
    g = gold_frame(spark, bronze_dir).where(is_usable("risk_score"))
    agg = g.groupBy("phase").agg(
        F.count(F.lit(1)).alias("scored"),
        F.percentile_approx("risk_score", [0.25, 0.5, 0.75, 0.95], accuracy).alias("q"))
    return agg.select("phase", "scored", *[F.col("q")[i].alias(n) for i, n in
                                           enumerate(("q25", "q50", "q75", "q95"))])


# -- silver-based ----------------------------------------------------------------------

def city_hourly_pressure_peak(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Peak crowd pressure per host city and UTC hour."""
    s = silver_frame(spark, bronze_dir).withColumn("city", trimmed("city")).where(
        F.col("city").isNotNull())
    return s.groupBy("city", utc_hour_start("event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("match_id").alias("matches"),
        F.max(usable_or_null("crowd_pressure")).alias("peak_pressure"))


CITY_HOURLY_PRESSURE_PEAK_SQL = f"""
WITH s AS ({SILVER_CONTEXT_SQL})
SELECT regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS city,
       time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
       COUNT(*) AS readings, COUNT(DISTINCT match_id) AS matches,
       MAX(crowd_pressure) FILTER (WHERE NOT isnan(crowd_pressure)) AS peak_pressure
FROM s WHERE city IS NOT NULL GROUP BY 1, 2
"""


def expected_crowd_load(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Expected attendance per match and venue: peak share sold times capacity."""
    s = silver_frame(spark, bronze_dir).where(
        F.col("match_id").isNotNull() & F.col("stadium_id").isNotNull()
        & F.col("capacity").isNotNull() & is_usable("tickets_sold_pct"))
    agg = s.groupBy("match_id", "stadium_id", "capacity").agg(
        F.count(F.lit(1)).alias("readings"), F.max("tickets_sold_pct").alias("peak_share"))
    attendance = F.col("peak_share") * F.col("capacity").cast("double")
    return agg.select("match_id", "stadium_id", "capacity", "readings", "peak_share",
                      attendance.alias("expected_attendance"),
                      F.try_divide(attendance, F.col("capacity").cast("double")).alias("load_ratio"))


EXPECTED_CROWD_LOAD_SQL = f"""
WITH s AS ({SILVER_CONTEXT_SQL}),
agg AS (SELECT match_id, stadium_id, capacity, COUNT(*) AS readings,
               MAX(tickets_sold_pct) AS peak_share
        FROM s WHERE match_id IS NOT NULL AND stadium_id IS NOT NULL AND capacity IS NOT NULL
          AND tickets_sold_pct IS NOT NULL AND NOT isnan(tickets_sold_pct)
        GROUP BY 1, 2, 3)
SELECT match_id, stadium_id, capacity, readings, peak_share,
       peak_share * CAST(capacity AS DOUBLE) AS expected_attendance,
       peak_share * CAST(capacity AS DOUBLE) / capacity AS load_ratio
FROM agg
"""


def approx_pressure_quantiles_by_stadium(spark: SparkSession, bronze_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of crowd pressure per stadium."""
    s = silver_frame(spark, bronze_dir).where(
        F.col("stadium_id").isNotNull() & is_usable("crowd_pressure"))
    agg = s.groupBy("stadium_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("crowd_pressure", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("stadium_id", "readings", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
