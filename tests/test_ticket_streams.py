"""Ticket shares and sell-out alerts under late, repeated and corrected updates."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Row

from crowdlens.plans.ticketing import TICKET_RUNNING_SHARE_SQL
from crowdlens.sources import bronze
from crowdlens.sources.landing import append_bronze
from crowdlens.streaming import ticketing as ts
from crowdlens.workspace import Workspace
from tests.helpers import assert_same, data_dir, duck

OPEN = datetime(2026, 7, 1, 12, 0, 0)


def land(spark, ws, rows):
    """Append made-up updates (id, match, minutes after the opening, increment); all openings are 0.50."""
    rows = [(i, m, OPEN + timedelta(minutes=t), 0.5, inc, "app") for i, m, t, inc in rows]
    append_bronze(ws, bronze.TICKET_UPDATES, spark.createDataFrame(rows, bronze.SCHEMAS[bronze.TICKET_UPDATES]).coalesce(1))


def alerts(ws):
    return {r.match_id: (r.sellout_update_id, (r.sellout_time - OPEN).total_seconds() / 60)
            for r in ts.read_sellout_alerts(ws).collect()}


def test_late_updates_move_and_withdraw_alerts(spark):
    ws = Workspace.fresh(spark, "sellout-test")
    land(spark, ws, [(1, 7, 0, 0.3), (2, 7, 300, 0.2), (3, 7, 301, 0.0), (4, 8, 0, 0.4), (5, 9, 5, None)])
    ts.stream_ticket_sellout_alert(ws)
    assert alerts(ws) == {7: (2, 300)}
    # Late, but timed before: match 7 sold out earlier; a refund after it changes nothing.
    land(spark, ws, [(6, 7, 100, 0.2), (7, 7, 400, -0.1), (8, 8, 60, 0.1)])
    land(spark, ws, [(6, 7, 100, 0.2), (2, 7, 300, 0.2)])  # delivered again
    ts.stream_ticket_sellout_alert(ws, max_files=1, stop_after=lambda q: len(q.recentProgress) >= 1)
    ts.stream_ticket_sellout_alert(ws)
    assert alerts(ws) == {7: (6, 100), 8: (8, 60)}
    # A late refund shows that match 8 never sold out, and match 7 only later.
    land(spark, ws, [(9, 8, 30, -0.05), (10, 7, 50, -0.1)])
    ts.stream_ticket_sellout_alert(ws)
    assert alerts(ws) == {7: (2, 300)}
    # At the same time, the smaller id comes first.
    land(spark, ws, [(0, 7, 300, 0.1), (11, 8, 90, 0.05)])
    ts.stream_ticket_sellout_alert(ws)
    assert alerts(ws) == {7: (0, 300), 8: (11, 90)}


@pytest.mark.parametrize("run,read,sql", [
    (ts.stream_ticket_running_share, ts.read_ticket_shares, TICKET_RUNNING_SHARE_SQL),
    (ts.stream_ticket_sellout_alert, ts.read_sellout_alerts, ts.SELLOUT_ALERT_SQL)], ids=["shares", "alerts"])
def test_any_arrival_order_ends_like_the_batch(spark, run, read, sql):
    d, ws = data_dir("odd"), Workspace.fresh(spark, "ticket-test")
    for part in bronze.ticket_updates(spark, d).randomSplit([0.4, 0.1, 0.5], seed=3):
        append_bronze(ws, bronze.TICKET_UPDATES, part)
        run(ws)
    assert_same(read(ws), duck(d), sql)


def test_a_batch_writes_only_what_it_changes(spark):
    ws = Workspace.fresh(spark, "ticket-test")
    land(spark, ws, [(i, 7, 60 * i, 0.01) for i in range(40)] + [(100 + i, 8, i, 0.0) for i in range(40)])
    ts.stream_ticket_running_share(ws)
    land(spark, ws, [(200, 7, 60 * 39 + 5, 0.01), (201, 8, 10, 0.0)])
    ts.stream_ticket_running_share(ws)
    newest = ts.share_table(ws).batches(ts.SHARE_SCHEMA).where("batch_id = 1")
    assert {r.update_id for r in newest.collect()} == {200, 201}


class CountedState:
    """A state variable in memory that counts its calls."""

    def __init__(self):
        self.rows, self.calls = {}, 0

    def getValue(self, key=()):
        self.calls += 1
        return self.rows.get(key)

    get = getValue

    def updateValue(self, key, row):
        self.calls += 1
        self.rows[key] = row

    def update(self, row):
        self.updateValue((), row)


def test_few_updates_take_few_calls_to_the_state_store():
    match = ts.MatchShares(alerts=False)
    match.updates, match.match = CountedState(), CountedState()
    for first in (0, 1):
        rows = [Row(time=h * 3_600_000_000, update_id=h, opening=30, hour=h, increment=0.01, step=1) for h in range(first, 100, 2)]
        changed = list(match.handleInputRows((7,), iter(rows), None))
    assert match.updates.calls + match.match.calls == 7
    assert max((r.update_id, r.share) for r in changed) == (99, 100)


def outgrown(spark, monkeypatch, run, read, sql):
    """Matches that get more updates, batch by batch, than are kept under one key."""
    monkeypatch.setattr(ts, "KEPT_WHOLE", 4)
    d, ws = data_dir("sf0.001"), Workspace.fresh(spark, "ticket-test")
    for part in bronze.ticket_updates(spark, d).randomSplit([0.3, 0.4, 0.3], seed=5):
        append_bronze(ws, bronze.TICKET_UPDATES, part)
        run(ws)
    assert_same(read(ws), duck(d), sql)


def test_shares_of_matches_that_outgrow_one_key(spark, monkeypatch):
    outgrown(spark, monkeypatch, ts.stream_ticket_running_share, ts.read_ticket_shares, TICKET_RUNNING_SHARE_SQL)


def test_alerts_of_matches_that_outgrow_one_key(spark, monkeypatch):
    outgrown(spark, monkeypatch, ts.stream_ticket_sellout_alert, ts.read_sellout_alerts, ts.SELLOUT_ALERT_SQL)
