"""How far the classifier's features move from the data it is trained on.

Two distributions are compared by the greatest difference between their
cumulative shares. That needs running counts over all values of a feature in
order, which no single task could hold. So the distinct values are dealt out in
ranges, counted within each range, and the counts of earlier ranges are carried
on through one short row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.risk import FEATURES, usable_or_null
from crowdlens.functions.time import utc_day
from crowdlens.plans.gold import gold_frame, with_gold
from crowdlens.session import storage_root


def value_counts(gold: DataFrame) -> DataFrame:
    """Rows per feature, week (from Monday, UTC) and value; the value is null where it is missing."""
    day = utc_day("event_time")
    values = [F.struct(F.lit(name).alias("feature"), usable_or_null(F.col(name).cast("double")).alias("value"))
              for name in FEATURES]
    rows = gold.select(F.date_sub(day, F.weekday(day)).alias("week_start"), F.explode(F.array(*values)).alias("f"))
    return rows.groupBy("f.feature", "week_start", "f.value").agg(F.count(F.lit(1)).alias("n"))


def drift_frame(gold: DataFrame) -> DataFrame:
    """Per feature and week, its rows, the share of missing values, and its
    greatest distance to the feature's values in all weeks."""
    storage_root(gold.sparkSession)
    # Every value has one range. The checkpoint fixes which, even if an executor is lost.
    dealt = (value_counts(gold).repartitionByRange("feature", "value")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    known = dealt.where("value IS NOT NULL")

    def up_to(*keys: str) -> F.Column:
        within = Window.partitionBy("part", *keys).orderBy("value").rangeBetween(Window.unboundedPreceding, 0)
        return F.sum("n").over(within)

    def carried(*keys: str) -> tuple[F.Column, F.Column]:
        """Counts of earlier ranges, and of all."""
        ranges = Window.partitionBy(*keys).orderBy("part").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(ranges), F.lit(0)), F.sum("n").over(Window.partitionBy(*keys))

    before, total = carried("feature")
    week_before, week_total = carried("feature", "week_start")
    carry = (known.groupBy("feature", "week_start", "part").agg(F.sum("n").alias("n"))
             .select("feature", "week_start", "part", before.alias("before"), total.alias("total"),
                     week_before.alias("week_before"), week_total.alias("week_total")))
    rows = known.select("*", up_to("feature").alias("all_n"), up_to("feature", "week_start").alias("week_n"),
                        F.sum("n").over(Window.partitionBy("part", "feature", "value")).alias("same_n"))
    rows = rows.join(carry, ["feature", "week_start", "part"])
    # Between two values of a week only the other distribution rises, so the
    # distance is greatest at one of the week's values or just before it.
    everything, week = F.col("before") + F.col("all_n"), F.col("week_before") + F.col("week_n")
    at = F.abs(week / F.col("week_total") - everything / F.col("total"))
    just_before = F.abs((week - F.col("n")) / F.col("week_total") - (everything - F.col("same_n")) / F.col("total"))
    drift = rows.groupBy("feature", "week_start").agg(F.max(F.greatest(at, just_before)).alias("drift"))
    weeks = dealt.groupBy("feature", "week_start").agg(
        F.sum("n").alias("readings"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"))
    return weeks.join(drift, ["feature", "week_start"], "left").select(
        "feature", "week_start", "readings", (F.col("missing") / F.col("readings")).alias("missing_share"), "drift")


def feature_drift_report(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Weekly drift of the five features, to decide when to retrain."""
    return drift_frame(gold_frame(spark, bronze_dir))


# Check SQL: both cumulative shares at every value of the feature, for every week.
FEATURE_DRIFT_REPORT_SQL = with_gold(f"""
, v AS (SELECT feature, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
               CASE WHEN NOT isnan(value) THEN value END AS value
        FROM ({' UNION ALL '.join(f"SELECT '{name}' AS feature, event_time, CAST({name} AS DOUBLE) AS value FROM gold"
                                  for name in FEATURES)})),
w AS (SELECT feature, week_start, COUNT(*) AS readings, COUNT(value) AS usable FROM v GROUP BY ALL),
grid AS (SELECT w.feature, week_start, usable, x.value
         FROM w JOIN (SELECT DISTINCT feature, value FROM v WHERE value IS NOT NULL) x USING (feature)),
n AS (SELECT feature, week_start, value, COUNT(*) AS n FROM v GROUP BY ALL),
s AS (SELECT g.feature, g.week_start, usable, g.value,
             SUM(COALESCE(n, 0)) OVER (PARTITION BY g.feature, g.week_start ORDER BY g.value) AS week_n,
             SUM(COALESCE(n, 0)) OVER (PARTITION BY g.feature ORDER BY g.value) AS all_n,
             SUM(COALESCE(n, 0)) OVER (PARTITION BY g.feature) AS total
      FROM grid g LEFT JOIN n ON n.feature = g.feature AND n.week_start = g.week_start AND n.value = g.value),
d AS (SELECT feature, week_start, MAX(abs(week_n / usable - all_n / total)) AS drift FROM s WHERE usable > 0 GROUP BY ALL)
SELECT w.feature, w.week_start, readings, (readings - usable) / readings AS missing_share, drift
FROM w LEFT JOIN d USING (feature, week_start)
""")
