"""Boundary rows built by the tests (made-up readings and schedule rows)."""

import tempfile
from datetime import datetime, timedelta

import pytest

from crowdlens.plans import readings, reports
from crowdlens.sources import bronze

KICK = datetime(2026, 7, 1, 18, 0, 0)


@pytest.fixture()
def bronze_dir(spark):
    """A tiny bronze folder: two matches, one rescheduled, and odd readings."""
    folder = tempfile.mkdtemp(prefix="edge-bronze-")
    matches = [(1, "A", "B", "Final", 1, KICK), (2, "C", "D", "Group", 1, KICK),
               (2, "C", "D", "Group", 1, KICK + timedelta(hours=14))]
    stadiums = [(1, "Arena", "Town", 1000)]
    rivalries = [("A", "B", 5)]
    delays = [-1.5, 0.0, 59.9, 60.0, 3600.0, 86399.0, 86400.0]
    rows = []
    for i, delay in enumerate(delays):
        t = KICK - timedelta(seconds=1)
        rows.append((i + 1, 1, t, t + timedelta(seconds=delay), 0.5, 0.5, 5.0, "X-gate-1/sensor-1"))
    # Exactly 7 h after the first kick-off of match 2 and 7 h before the second: a tie.
    tie = KICK + timedelta(hours=7)
    rows.append((100, 2, tie, tie, 0.5, 0.5, 5.0, None))
    # 6 h 30 min 30 s before the first kick-off: a negative offset, truncated toward zero.
    early = KICK - timedelta(hours=6, minutes=30, seconds=30)
    rows.append((101, 2, early, early, 0.5, 0.5, 5.0, None))
    for name, data in ((bronze.MATCHES, matches), (bronze.STADIUMS, stadiums),
                       (bronze.RIVALRIES, rivalries), (bronze.READINGS, rows),
                       (bronze.TICKET_UPDATES, [])):
        spark.createDataFrame(data, bronze.SCHEMAS[name]).coalesce(1).write.parquet(
            bronze.table_path(folder, name))
    return folder


def test_delay_buckets_and_truncation(spark, bronze_dir):
    got = {r.bucket: (r.rows, r.max_delay_seconds) for r in readings.late_reading_report(spark, bronze_dir).collect()}
    assert got["early"] == (1, -1)
    assert got["under_1m"] == (4, 59)
    assert got["1m_to_1h"] == (1, 60)
    assert got["1h_to_1d"] == (2, 86399)
    assert got["over_1d"] == (1, 86400)


def test_off_schedule_tie_and_negative_offset(spark, bronze_dir):
    got = {r.reading_id: (r.nearest_kickoff, r.offset_minutes)
           for r in readings.off_schedule_readings(spark, bronze_dir).collect()}
    assert set(got) == {100, 101}
    assert got[100] == (KICK, 420)
    assert got[101] == (KICK, -390)


def test_one_second_before_kickoff_is_bucket_minus_15(spark, bronze_dir):
    got = {r.bucket_start_min: r.readings for r in reports.risk_by_kickoff_offset(spark, bronze_dir).collect()}
    assert got[-15] == 7


@pytest.fixture()
def ticket_dir(spark):
    """Made-up ticket feed: a sell-out, a refund after it, channel variants."""
    folder = tempfile.mkdtemp(prefix="edge-tickets-")
    t0 = datetime(2026, 6, 30, 10, 0, 0)
    updates = [(1, 7, t0 + timedelta(minutes=5), 0.95, 0.03, "Online"),
               (2, 7, t0 + timedelta(minutes=20), 0.95, 0.05, " online "),
               (3, 7, t0 + timedelta(hours=1, minutes=10), 0.95, -0.02, None),
               (4, 7, t0 + timedelta(hours=1, minutes=40), 0.95, 0.01, "app"),
               (4, 7, t0 + timedelta(hours=1, minutes=40), 0.95, 0.01, "app")]
    for name, data in ((bronze.TICKET_UPDATES, updates), (bronze.READINGS, []), (bronze.MATCHES, []),
                       (bronze.STADIUMS, []), (bronze.RIVALRIES, [])):
        spark.createDataFrame(data, bronze.SCHEMAS[name]).coalesce(1).write.parquet(
            bronze.table_path(folder, name))
    return folder


def test_ticket_ledger_edges(spark, ticket_dir):
    from crowdlens.plans import ticketing

    shares = {r.update_id: r.share_after for r in ticketing.ticket_running_share(spark, ticket_dir).collect()}
    assert shares == {1: 0.98, 2: 1.0, 3: 0.98, 4: 0.99}
    sell = ticketing.ticket_sellout_time(spark, ticket_dir).collect()
    assert [(r.match_id, r.sellout_update_id, r.updates_before) for r in sell] == [(7, 2, 1)]
    hours = sorted((r.hour_start.hour, r.updates, r.share_end, r.share_change)
                   for r in ticketing.ticketing_velocity(spark, ticket_dir).collect())
    assert hours == [(10, 2, 1.0, 0.05), (11, 2, 0.99, -0.01)]
    mix = {r.channel: (r.updates, r.increments_total, r.refunds)
           for r in ticketing.ticket_channel_mix(spark, ticket_dir).collect()}
    assert mix == {"online": (2, 0.08, 0), None: (1, -0.02, 1), "app": (1, 0.01, 0)}
