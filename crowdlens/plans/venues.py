"""Reports for the people who run a venue or its city: risk by local hour, how
full each stand gets, stadium entries that contradict each other, and when a
city has the most spectators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.risk import usable_or_null
from crowdlens.functions.text import folded, trimmed
from crowdlens.operators.lookup import lookup_join, sized
from crowdlens.plans.gold import gold_frame, with_gold
from crowdlens.plans.ticketing import TICKET_RUNNING_SHARE_SQL, running_share_frame
from crowdlens.sources import bronze


def stadium_local_hour_risk(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Risk per stadium and hour of its local clock, to set shifts by.

    Stadiums without a known clock are left out.
    """
    clocks = (bronze.read_bronze(spark, bronze_dir, bronze.STADIUM_CLOCKS).where("utc_offset_min IS NOT NULL")
              .select(F.col("stadium_id").cast("int").alias("stadium_id"), "utc_offset_min"))
    rows = lookup_join(gold_frame(spark, bronze_dir), clocks, ["stadium_id"], "reading_id", "inner")
    local = F.unix_seconds("event_time") + F.col("utc_offset_min") * 60
    high = F.count_if(F.col("risk_level") == "High")
    return (rows.groupBy("stadium_id", F.floor(F.pmod(local, F.lit(86400)) / 3600).cast("int").alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("readings"), high.alias("high_readings"),
                 (high / F.count(F.lit(1))).alias("high_share"), F.max(usable_or_null("crowd_pressure")).alias("peak_pressure")))


STADIUM_LOCAL_HOUR_RISK_SQL = with_gold("""
SELECT g.stadium_id, CAST(hour(event_time::TIMESTAMP + to_minutes(utc_offset_min)) AS INTEGER) AS local_hour,
       COUNT(*) AS readings, COUNT(*) FILTER (WHERE risk_level = 'High') AS high_readings,
       COUNT(*) FILTER (WHERE risk_level = 'High') / COUNT(*) AS high_share,
       MAX(crowd_pressure) FILTER (WHERE NOT isnan(crowd_pressure)) AS peak_pressure
FROM gold g JOIN bronze_stadium_clocks c ON g.stadium_id = c.stadium_id AND utc_offset_min IS NOT NULL
GROUP BY 1, 2
""")


def venue_capacity_audit(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Stadium ids with several names or capacities, and the readings that each
    of these variants is joined to."""
    variants = bronze.stadiums(spark, bronze_dir).select("stadium_id", "stadium", "capacity").distinct()
    shared = variants.groupBy("stadium_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("stadium_id")
    per_match = bronze.readings(spark, bronze_dir).groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    venues = bronze.matches(spark, bronze_dir).select("match_id", "stadium_id").distinct().join(sized(shared), "stadium_id")
    readings = per_match.join(venues, "match_id").groupBy("stadium_id").agg(F.sum("n").alias("readings"))
    return (variants.join(sized(shared), "stadium_id").join(readings, "stadium_id", "left")
            .select("stadium_id", "stadium", "capacity", F.coalesce("readings", F.lit(0)).alias("readings")))


VENUE_CAPACITY_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT stadium_id, stadium, capacity FROM bronze_stadiums)
SELECT stadium_id, stadium, capacity,
       (SELECT COUNT(*) FROM bronze_crowd_stream r WHERE r.match_id IN
          (SELECT match_id FROM bronze_matches m WHERE m.stadium_id = v.stadium_id)) AS readings
FROM v WHERE stadium_id IN (SELECT stadium_id FROM v GROUP BY 1 HAVING COUNT(*) > 1)
"""


def stand_occupancy_peak(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """When each stand is fullest, and the gate that most people come through.

    Reports are summed per minute first, so the running count of a stand goes
    over the minutes of its match, however many reports there are.
    """
    counts = (bronze.read_bronze(spark, bronze_dir, bronze.GATE_COUNTS).dropDuplicates(["count_id"])
              .where("match_id IS NOT NULL").withColumns({
                  "stand": folded("stand"), "entered": F.coalesce("entered", F.lit(0)),
                  "exited": F.coalesce("exited", F.lit(0))}))
    group = ["match_id", "stadium_id", "stand"]
    minutes = counts.groupBy(*group, "count_time").agg(
        F.sum("entered").alias("came"), F.sum(F.col("entered") - F.col("exited")).alias("change"))
    inside = F.sum("change").over(Window.partitionBy(*group).orderBy("count_time"))
    peaks = (minutes.withColumn("inside", inside).groupBy(*group)
             .agg(F.max(F.struct("inside", (-F.unix_micros("count_time")).alias("early"), "count_time")).alias("peak"),
                  F.sum("came").alias("entered_total")))
    gates = (counts.where("gate IS NOT NULL").groupBy(*group, "gate").agg(F.sum("entered").alias("came"))
             .groupBy(*group).agg(F.max(F.struct("came", (-F.col("gate")).alias("low"))).alias("most"))
             .select(*[F.col(c).alias(f"g_{c}") for c in group], (-F.col("most.low")).alias("busiest_gate")))
    same = [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in group]
    return peaks.join(gates, same, "left").select(
        *group, F.col("peak.inside").alias("peak_inside"), F.col("peak.count_time").alias("peak_time"),
        "entered_total", "busiest_gate")


STAND_OCCUPANCY_PEAK_SQL = """
WITH c AS (SELECT match_id, stadium_id, lower(regexp_replace(stand, '^\\s+|\\s+$', '', 'g')) AS stand, gate, count_time,
                  COALESCE(entered, 0) AS entered, COALESCE(exited, 0) AS exited
           FROM (SELECT DISTINCT ON (count_id) * FROM bronze_gate_counts ORDER BY count_id) WHERE match_id IS NOT NULL),
t AS (SELECT match_id, stadium_id, stand, count_time, SUM(entered - exited) AS change FROM c GROUP BY ALL),
i AS (SELECT *, SUM(change) OVER (PARTITION BY match_id, stadium_id, stand ORDER BY count_time) AS inside FROM t),
p AS (SELECT match_id, stadium_id, stand, MAX(inside) AS peak_inside, arg_min(count_time, (-inside, count_time)) AS peak_time
      FROM i GROUP BY ALL),
g AS (SELECT match_id, stadium_id, stand, gate, SUM(entered) AS came FROM c WHERE gate IS NOT NULL GROUP BY ALL),
b AS (SELECT match_id, stadium_id, stand, arg_min(gate, (-came, gate)) AS busiest_gate FROM g GROUP BY ALL),
e AS (SELECT match_id, stadium_id, stand, SUM(entered) AS entered_total FROM c GROUP BY ALL)
SELECT p.match_id, p.stadium_id, p.stand, CAST(p.peak_inside AS BIGINT) AS peak_inside, p.peak_time,
       CAST(e.entered_total AS BIGINT) AS entered_total, b.busiest_gate
FROM p JOIN e ON p.match_id = e.match_id AND p.stadium_id = e.stadium_id AND p.stand IS NOT DISTINCT FROM e.stand
LEFT JOIN b ON p.match_id = b.match_id AND p.stadium_id = b.stadium_id AND p.stand IS NOT DISTINCT FROM b.stand
"""


# Spectators are in town from so long before kick-off to so long after it, in microseconds.
_ARRIVE, _LEAVE = 3 * 3_600_000_000, 2 * 3_600_000_000
_DAY = 86_400_000_000


def match_crowds(matches: DataFrame, stadiums: DataFrame, updates: DataFrame) -> DataFrame:
    """``match_id, city, kickoff, spectators`` by seats and the last known share of tickets sold.

    A rescheduled match counts at its latest kick-off, a stadium under its
    greatest capacity. Matches that lack any of this, or have no spectator,
    are left out.
    """
    m = matches.where("kickoff IS NOT NULL").groupBy("match_id").agg(F.max(F.struct("kickoff", "stadium_id")).alias("m"))
    s = (stadiums.where("capacity IS NOT NULL").groupBy("stadium_id")
         .agg(F.min(F.struct((-F.col("capacity")).alias("seats"), "city")).alias("s")))
    sold = running_share_frame(updates).groupBy("match_id").agg(
        F.max(F.struct("update_time", "update_id", "share_h")).alias("t"))
    rows = (m.select("match_id", "m.*").join(s, "stadium_id").join(sold, "match_id")
            .select("match_id", trimmed("s.city").alias("city"), "kickoff",
                    F.floor(-F.col("s.seats") * F.col("t.share_h") / 100).alias("spectators")))
    return rows.where("city IS NOT NULL AND spectators >= 1")


def peak_attendance_frame(crowds: DataFrame) -> DataFrame:
    """Per city and UTC day, the most spectators present at one instant.

    Crowds are cut at midnight, so each day of a city is swept on its own:
    people are added where a crowd begins and taken off where it ends.
    """
    begin, end = F.unix_micros("kickoff") - _ARRIVE, F.unix_micros("kickoff") + _LEAVE
    days = crowds.select("city", "spectators", begin.alias("b"), end.alias("e")).withColumn(
        "d", F.explode(F.sequence(F.floor(F.col("b") / _DAY), F.floor((F.col("e") - 1) / _DAY))))
    edges = days.select("city", "d", F.explode(F.array(
        F.struct(F.greatest("b", F.col("d") * _DAY).alias("at"), F.col("spectators").alias("people"), F.lit(1).alias("matches")),
        F.struct(F.least("e", (F.col("d") + 1) * _DAY).alias("at"), (-F.col("spectators")).alias("people"),
                 F.lit(-1).alias("matches")))).alias("x"))
    steps = edges.groupBy("city", "d", "x.at").agg(F.sum("x.people").alias("people"), F.sum("x.matches").alias("matches"))
    so_far = Window.partitionBy("city", "d").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    present = steps.select("city", "d", F.sum("people").over(so_far).alias("people"), (-F.col("at")).alias("earliest"),
                           F.sum("matches").over(so_far).alias("matches"))
    return (present.groupBy("city", "d").agg(F.max(F.struct("people", "earliest", "matches")).alias("p"))
            .select("city", F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
                    F.col("p.people").alias("peak_spectators"), F.timestamp_micros(-F.col("p.earliest")).alias("peak_start"),
                    F.col("p.matches").alias("matches_at_peak")))


def city_peak_attendance(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """When each host city has the most spectators at once, as overlapping
    matches share its police, medical teams and transport."""
    return peak_attendance_frame(match_crowds(bronze.matches(spark, bronze_dir), bronze.stadiums(spark, bronze_dir),
                                              bronze.ticket_updates(spark, bronze_dir)))


# Check SQL: everyone present is counted at each instant when a crowd or a day begins.
CITY_PEAK_ATTENDANCE_SQL = f"""
WITH shares AS ({TICKET_RUNNING_SHARE_SQL}),
t AS (SELECT match_id, CAST(round(arg_max(share_after, (epoch_us(update_time), update_id)) * 100) AS BIGINT) AS share
      FROM shares GROUP BY match_id),
m AS (SELECT DISTINCT ON (match_id) match_id, kickoff::TIMESTAMP AS kickoff, stadium_id FROM bronze_matches
      WHERE kickoff IS NOT NULL ORDER BY match_id, kickoff DESC, stadium_id DESC NULLS LAST),
s AS (SELECT DISTINCT ON (stadium_id) stadium_id, capacity, regexp_replace(city, '^\\s+|\\s+$', '', 'g') AS city
      FROM bronze_stadiums WHERE capacity IS NOT NULL ORDER BY stadium_id, capacity DESC, city),
c AS (SELECT city, kickoff - INTERVAL 3 HOUR AS b, kickoff + INTERVAL 2 HOUR AS e, capacity * share // 100 AS people
      FROM m JOIN s USING (stadium_id) JOIN t USING (match_id) WHERE capacity * share >= 100),
instants AS (SELECT city, b AS moment FROM c
             UNION SELECT city, date_trunc('day', e) FROM c WHERE date_trunc('day', e) > b AND date_trunc('day', e) < e),
present AS (SELECT i.city, moment, SUM(people) AS people, COUNT(*) AS matches
            FROM instants i JOIN c ON c.city = i.city AND b <= moment AND moment < e GROUP BY ALL)
SELECT city, CAST(moment AS DATE) AS day, CAST(people AS BIGINT) AS peak_spectators, moment AS peak_start, matches AS matches_at_peak
FROM present QUALIFY row_number() OVER (PARTITION BY city, CAST(moment AS DATE) ORDER BY people DESC, moment) = 1
"""
