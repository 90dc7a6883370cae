"""Ticketing ledger: running share of tickets sold per match, sell-out
times, hourly velocity, channel mix and the ledger share as of each
sensor reading.

Shares are kept exactly, in integer hundredths. The running share with a
cap at 100 follows a closed form that needs only prefix scans:

    S_n = opening + increments up to n               (uncapped)
    D_n = max(0, max_{j <= n} (S_j - 100))           (amount cut by the cap)
    share_n = S_n - D_n

so it is computed with the time slices of operators.sequence (prefix
sums and maxima within a slice, carried across slices through per-slice
summaries) and never needs one match's updates in a single task.

Per-slice summaries and per-match openings are derived tables whose size
is only known once computed; they are joined plainly and adaptive execution
broadcasts them from their measured shuffle size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.text import folded
from crowdlens.functions.time import utc_hour_start
from crowdlens.operators.sequence import SLICE, slice_carry, slice_window, with_slice
from crowdlens.sources import bronze

FULL = 100  # a share of 1.00, in hundredths
SALES_SLICE = 3600  # tickets are sold over weeks, so slices are hours


def hundredths(col: str) -> F.Column:
    return F.round(F.col(col) * F.lit(100.0)).cast("bigint")


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per update_id (copies of an id are identical)."""
    return updates.dropDuplicates(["update_id"])


def openings(updates: DataFrame) -> DataFrame:
    """Per match, the opening share of its earliest update, in hundredths."""
    first = updates.groupBy("match_id").agg(
        F.min(F.struct("update_time", "update_id", "opening_pct")).alias("f"))
    return first.select("match_id", F.round(F.col("f.opening_pct") * F.lit(100.0))
                        .cast("bigint").alias("opening_h"))


def running_share_frame(updates: DataFrame, start_h: DataFrame | None = None) -> DataFrame:
    """Share after every update: opening plus increments in (time, id)
    order, capped at 1.00 after each step; null increments add nothing and
    refunds lower the share. Adds ``share_h`` (hundredths) and ``share_after``.

    ``start_h`` (match_id, opening_h) may give the share each match starts
    from, in hundredths: the capped recurrence restarted from a known share
    equals a fresh run with that share as opening, so a tail of updates can
    be recomputed from the share just before it."""
    u = distinct_updates(updates).select(
        "update_id", "match_id", "update_time", "increment_pct",
        F.coalesce(hundredths("increment_pct"), F.lit(0).cast("bigint")).alias("inc_h"))
    keys, order = ["match_id"], ["update_time", "update_id"]
    w = slice_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    local = (with_slice(u, "update_time", SALES_SLICE).withColumn("p", F.sum("inc_h").over(w))
             .withColumn("pmax", F.max("p").over(w)))
    summary = local.groupBy("match_id", SLICE).agg(F.sum("inc_h").alias("total"), F.max("p").alias("maxp"))
    # Both carries run over the same window, so a slice's own total and peak
    # are all that is exchanged.
    before = Window.partitionBy("match_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = (summary.withColumn("c", F.coalesce(F.sum("total").over(before), F.lit(0).cast("bigint")))
               .withColumn("cm", F.max(F.col("c") + F.col("maxp")).over(before)))
    rows = local.join(carried.select("match_id", SLICE, "c", "cm"), ["match_id", SLICE])
    rows = rows.join(openings(updates) if start_h is None else start_h, "match_id")
    s = F.col("opening_h") + F.col("c") + F.col("p")
    best = F.col("opening_h") + F.greatest(F.coalesce("cm", F.lit(None).cast("bigint")),
                                           F.col("c") + F.col("pmax"))
    cut = F.greatest(F.lit(0).cast("bigint"), best - F.lit(FULL))
    out = rows.withColumn("share_h", s - cut)
    return out.select("update_id", "match_id", "update_time", "increment_pct", "share_h",
                      F.round(F.col("share_h") / F.lit(100.0), 2).alias("share_after"))


def ticket_running_share(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Each match's share of tickets sold after every ticketing update."""
    return running_share_frame(bronze.ticket_updates(spark, bronze_dir)).drop("share_h")


# A recursive reference: the share is stepped update by update, in hundredths.
TICKET_RUNNING_SHARE_SQL = """
WITH RECURSIVE u AS (
  SELECT update_id, match_id, update_time, increment_pct, opening_pct,
         COALESCE(CAST(round(increment_pct * 100) AS BIGINT), 0) AS inc,
         row_number() OVER (PARTITION BY match_id ORDER BY update_time, update_id) AS n
  FROM (SELECT DISTINCT ON (update_id) * FROM bronze_ticket_updates ORDER BY update_id)),
o AS (SELECT match_id, CAST(round(opening_pct * 100) AS BIGINT) AS opening FROM u WHERE n = 1),
s(match_id, n, share) AS (
  SELECT u.match_id, u.n, LEAST(100, o.opening + u.inc) FROM u JOIN o USING (match_id) WHERE u.n = 1
  UNION ALL
  SELECT u.match_id, u.n, LEAST(100, s.share + u.inc)
  FROM s JOIN u ON u.match_id = s.match_id AND u.n = s.n + 1)
SELECT u.update_id, u.match_id, u.update_time, u.increment_pct, round(s.share / 100.0, 2) AS share_after
FROM u JOIN s USING (match_id, n)
"""


def ticket_sellout_time(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """When each match first reached a share of 1.00, and updates before it."""
    shares = running_share_frame(bronze.ticket_updates(spark, bronze_dir))
    first = (shares.where(F.col("share_h") >= F.lit(FULL)).groupBy("match_id")
             .agg(F.min(F.struct("update_time", "update_id")).alias("s")))
    first = first.select("match_id", F.col("s.update_id").alias("sellout_update_id"),
                         F.col("s.update_time").alias("sellout_time"))
    before = (F.struct("update_time", "update_id")
              < F.struct(F.col("sellout_time"), F.col("sellout_update_id")))
    counts = shares.join(first, "match_id").groupBy("match_id").agg(
        F.count_if(before).alias("updates_before"))
    return first.join(counts, "match_id").select(
        "match_id", "sellout_update_id", "sellout_time", "updates_before")


def ticketing_velocity(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per match and UTC hour with updates, how much the running share moved.

    Hours with updates are at most the hours of a match's sales window, so
    the window over hours per match is bounded by time, not by volume.
    """
    updates = bronze.ticket_updates(spark, bronze_dir)
    shares = running_share_frame(updates)
    hourly = shares.groupBy("match_id", utc_hour_start("update_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.max(F.struct("update_time", "update_id", "share_h")).alias("last"))
    hourly = hourly.join(openings(updates), "match_id")
    prev = F.lag("last.share_h").over(Window.partitionBy("match_id").orderBy("hour_start"))
    start = F.coalesce(prev, F.col("opening_h"))
    return hourly.select(
        "match_id", "hour_start", "updates",
        F.round(F.col("last.share_h") / F.lit(100.0), 2).alias("share_end"),
        F.round((F.col("last.share_h") - start) / F.lit(100.0), 2).alias("share_change"))


def ticket_channel_mix(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Updates, net increments and refunds per match and normalised channel."""
    u = distinct_updates(bronze.ticket_updates(spark, bronze_dir))
    agg = u.groupBy("match_id", folded("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.coalesce(F.sum(hundredths("increment_pct")), F.lit(0).cast("bigint")).alias("total_h"),
        F.count_if(F.col("increment_pct") < 0).alias("refunds"))
    return agg.select("match_id", "channel", "updates",
                      F.round(F.col("total_h") / F.lit(100.0), 2).alias("increments_total"),
                      "refunds")


TICKET_CHANNEL_MIX_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM bronze_ticket_updates ORDER BY update_id)
SELECT match_id, lower(regexp_replace(channel, '^\\s+|\\s+$', '', 'g')) AS channel, COUNT(*) AS updates,
       round(COALESCE(SUM(CAST(round(increment_pct * 100) AS BIGINT)), 0) / 100.0, 2) AS increments_total,
       COUNT(*) FILTER (WHERE increment_pct < 0) AS refunds
FROM u GROUP BY 1, 2
"""


def share_at_reading_frame(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of lookup: each reading with the ledger share of its match's
    latest update at or before its event time (greater update_id on ties),
    the opening share when none is that early, null without updates.

    Readings and ledger rows are merged into one time line per match
    (ledger rows first at equal times) and the last ledger value is carried
    forward, within a slice by a window and across slices by a summary.
    """
    shares = running_share_frame(updates)
    ledger = shares.select("match_id", F.col("update_time").alias("t"), F.lit(0).alias("kind"),
                           F.col("update_id").alias("seq"), "share_h",
                           F.lit(None).cast("double").alias("reported_share"))
    reads = readings.where(F.col("match_id").isNotNull()).select(
        "match_id", F.col("event_time").alias("t"), F.lit(1).alias("kind"),
        F.col("reading_id").alias("seq"), F.lit(None).cast("bigint").alias("share_h"),
        F.col("tickets_sold_pct").alias("reported_share"))
    keys, order = ["match_id"], ["t", "kind", "seq"]
    w = slice_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    rows = with_slice(ledger.unionByName(reads), "t")
    local = rows.withColumn("last_h", F.last("share_h", ignorenulls=True).over(w))
    # The last ledger row of a slice is taken whole, so both branches need the
    # same columns and share one exchange.
    last = F.max(F.when(F.col("kind") == 0, F.struct("t", "seq", "share_h", "reported_share")))
    summary = rows.groupBy("match_id", SLICE).agg(last["share_h"].alias("slice_last"))
    carry = slice_carry(summary, keys, {"carried": F.last("slice_last", ignorenulls=True)})
    rows = local.where(F.col("kind") == 1).join(carry, ["match_id", SLICE], "left")
    rows = rows.join(openings(updates), "match_id", "left")
    ledger_share = F.round(F.coalesce("last_h", "carried", "opening_h") / F.lit(100.0), 2)
    return rows.select(F.col("seq").alias("reading_id"), "match_id", F.col("t").alias("event_time"),
                       "reported_share", ledger_share.alias("ledger_share"),
                       (F.col("reported_share") - ledger_share).alias("gap"))


def ticket_share_at_reading(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Every reading with the ticketing ledger's share as of its event time."""
    return share_at_reading_frame(bronze.readings(spark, bronze_dir),
                                  bronze.ticket_updates(spark, bronze_dir))


def ticket_sensor_divergence(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Per match, how far the sensors' ticket share strays from the ledger."""
    rows = ticket_share_at_reading(spark, bronze_dir).where(
        F.col("gap").isNotNull() & ~F.isnan("gap"))
    gap = F.abs(F.col("gap"))
    return rows.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("compared"), F.avg(gap).alias("mean_abs_gap"),
        F.max(gap).alias("max_abs_gap"), F.count_if(gap > F.lit(0.10)).alias("worse_than_10pt"))


_LEDGER_SQL = TICKET_RUNNING_SHARE_SQL.replace(
    "SELECT u.update_id, u.match_id, u.update_time, u.increment_pct, round(s.share / 100.0, 2) AS share_after",
    "SELECT u.update_id, u.match_id, u.update_time, u.increment_pct, round(s.share / 100.0, 2) AS share_after, "
    "(SELECT round(o.opening / 100.0, 2) FROM o WHERE o.match_id = u.match_id) AS opening")

TICKET_SHARE_AT_READING_SQL = f"""
WITH ledger AS ({_LEDGER_SQL}),
open AS (SELECT DISTINCT match_id, opening FROM ledger),
at_time AS (SELECT match_id, update_time, arg_max(share_after, update_id) AS share_after
            FROM ledger GROUP BY match_id, update_time),
r AS (SELECT * FROM bronze_crowd_stream WHERE match_id IS NOT NULL),
j AS (
  SELECT r.reading_id, r.match_id, r.event_time, r.tickets_sold_pct AS reported_share,
         COALESCE(a.share_after, o.opening) AS ledger_share
  FROM r ASOF LEFT JOIN at_time a ON r.match_id = a.match_id AND r.event_time >= a.update_time
  LEFT JOIN open o ON o.match_id = r.match_id)
SELECT reading_id, match_id, event_time, reported_share, ledger_share,
       reported_share - ledger_share AS gap
FROM j
"""

TICKET_SENSOR_DIVERGENCE_SQL = f"""
WITH s AS ({TICKET_SHARE_AT_READING_SQL})
SELECT match_id, COUNT(*) AS compared, AVG(abs(gap)) AS mean_abs_gap, MAX(abs(gap)) AS max_abs_gap,
       COUNT(*) FILTER (WHERE abs(gap) > 0.10) AS worse_than_10pt
FROM s WHERE gap IS NOT NULL AND NOT isnan(gap) GROUP BY match_id
"""

TICKET_SELLOUT_TIME_SQL = f"""
WITH l AS ({TICKET_RUNNING_SHARE_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY update_time, update_id) - 1 AS before_n
      FROM l),
f AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY update_time, update_id) AS k
      FROM o WHERE share_after >= 1.0)
SELECT match_id, update_id AS sellout_update_id, update_time AS sellout_time, before_n AS updates_before
FROM f WHERE k = 1
"""

TICKETING_VELOCITY_SQL = f"""
WITH l AS ({_LEDGER_SQL}),
h AS (SELECT match_id, time_bucket(INTERVAL 1 HOUR, update_time) AS hour_start, COUNT(*) AS updates,
             arg_max(share_after, (epoch_us(update_time), update_id)) AS share_end, MAX(opening) AS opening
      FROM l GROUP BY 1, 2)
SELECT match_id, hour_start, updates, share_end,
       round(share_end - COALESCE(lag(share_end) OVER (PARTITION BY match_id ORDER BY hour_start), opening), 2)
         AS share_change
FROM h
"""
