"""Weekly feature drift against SQL and a brute-force distance."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crowdlens.functions.risk import FEATURES
from crowdlens.ml import drift
from tests.helpers import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same(drift.feature_drift_report(spark, d), duck(d), drift.FEATURE_DRIFT_REPORT_SQL)


def test_distance_of_many_values_over_many_ranges(spark):
    """Made-up values: continuous, one very frequent, some missing, a week with none."""
    rng = random.Random(3)
    monday = datetime(2026, 6, 1)
    rows = []
    for i in range(3000):
        week = i % 3
        value = 0.25 if i % 4 == 0 else rng.gauss(week / 4, 1)
        rows.append((monday + timedelta(days=7 * week, seconds=i), None if week == 2 and i % 2 else value))
    rows += [(monday + timedelta(days=28), None), (monday + timedelta(days=28, hours=2), float("nan"))]
    gold = spark.createDataFrame(rows, "event_time timestamp, x double").select(
        "event_time", *[F.col("x").alias(name) for name in FEATURES])
    got = {(r.feature, (r.week_start - monday.date()).days // 7): r for r in drift.drift_frame(gold).collect()}
    usable = [(t, v) for t, v in rows if v is not None and v == v]
    for week in (0, 1, 2):
        own = [v for t, v in usable if (t - monday).days // 7 == week]
        want = max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for _, v in usable) / len(usable))
                   for x in {v for _, v in usable})
        for name in FEATURES:
            assert got[name, week].drift == pytest.approx(want)
    empty = got["crowd_pressure", 4]
    assert (empty.readings, empty.missing_share, empty.drift) == (2, 1.0, None)
    assert len(got) == 4 * len(FEATURES)
