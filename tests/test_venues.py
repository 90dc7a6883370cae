"""Venue reports against reference SQL."""

from datetime import datetime, timedelta

import pytest

from crowdlens.plans import venues
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (venues.stadium_local_hour_risk, venues.STADIUM_LOCAL_HOUR_RISK_SQL),
    (venues.venue_capacity_audit, venues.VENUE_CAPACITY_AUDIT_SQL),
    (venues.stand_occupancy_peak, venues.STAND_OCCUPANCY_PEAK_SQL),
    (venues.city_peak_attendance, venues.CITY_PEAK_ATTENDANCE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_peak_attendance_at_midnight_and_on_ties(spark):
    """Made-up crowds, counted at every quarter of an hour."""
    start = datetime(2026, 7, 1)
    rows = [(i, city, start + timedelta(minutes=15 * quarter), people) for i, (city, quarter, people) in enumerate([
        ("A", 80, 10), ("A", 88, 7), ("A", 100, 5), ("A", 60, 10), ("B", 12, 3), ("B", 32, 3), ("B", 52, 3), ("B", 88, 4)])]
    crowds = spark.createDataFrame(rows, "match_id bigint, city string, kickoff timestamp, spectators bigint")
    want = {}
    for quarter in range(-20, 200):
        at = start + timedelta(minutes=15 * quarter)
        for city in "AB":
            here = [n for _, c, k, n in rows if c == city and k - timedelta(hours=3) <= at < k + timedelta(hours=2)]
            if here and sum(here) > want.get((city, at.date()), (0,))[0]:
                want[city, at.date()] = (sum(here), at, len(here))
    assert {(r.city, r.day): tuple(r[2:]) for r in venues.peak_attendance_frame(crowds).collect()} == want
