"""Timelines equal the plain per-match window, whatever the length of slices."""

import pytest

from crowdlens.plans import gold, readings, timelines
from crowdlens.sources import bronze
from tests.helpers import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", [
    (timelines.rolling_crowd_pressure, timelines.ROLLING_CROWD_PRESSURE_SQL),
    (timelines.risk_level_transitions, timelines.RISK_LEVEL_TRANSITIONS_SQL),
], ids=["rolling_pressure", "transitions"])
def test_timelines_match_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("slice_seconds", [1, 300, 100_000])
def test_windows_cross_slice_borders(spark, slice_seconds):
    d = data_dir("sf0.001")
    rolling = timelines.rolling_pressure_frame(readings.dedup_frame(bronze.readings(spark, d)), slice_seconds=slice_seconds)
    assert_same(rolling, duck(d), timelines.ROLLING_CROWD_PRESSURE_SQL)
    transitions = timelines.transitions_frame(gold.gold_frame(spark, d), slice_seconds=slice_seconds)
    assert_same(transitions, duck(d), timelines.RISK_LEVEL_TRANSITIONS_SQL)
