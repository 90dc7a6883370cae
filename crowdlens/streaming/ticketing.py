"""Ticket shares and sell-out alerts kept current from the ticketing feed.

Updates may arrive late or twice, so a share already written may have to change
and an alert may have to be taken back. The stream's checkpoint holds the state
of every match. Most matches have few updates, which are kept, read and written
as a whole. Beyond ``KEPT_WHOLE`` updates they are kept by hour of sale, and for
each hour the share that it starts from and ends with. A batch then reads and
writes only the hours of its own updates, and later ones as long as the share
handed on to them differs from before. Its work doesn't grow with what earlier
batches brought.

Results are upserted: a batch writes the rows that it changed, and readers take
the newest row per key.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from crowdlens.plans.ticketing import FULL, SALES_SLICE, TICKET_SELLOUT_TIME_SQL, hundredths
from crowdlens.sources import bronze
from crowdlens.sources.landing import landed_stream
from crowdlens.streaming.medallion import struct_of
from crowdlens.streaming.runner import RunResult, run_foreach_batch
from crowdlens.streaming.tables import BatchTable
from crowdlens.workspace import Workspace

SHARE_SCHEMA = struct_of([("update_id", "long"), ("match_id", "long"), ("update_time", "timestamp"),
                          ("increment_pct", "double"), ("share_after", "double")])
ALERT_SCHEMA = struct_of([("match_id", "long"), ("sellout_update_id", "long"), ("sellout_time", "timestamp")])

# The store that keeps several named states per match.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
# Times are in microseconds and shares in hundredths.
_UPDATES = "times array<bigint>, ids array<bigint>, increments array<double>, steps array<bigint>, shares array<bigint>"
_MATCH = ("first_time bigint, first_id bigint, opening bigint, hours array<bigint>, starts array<bigint>, "
          "ends array<bigint>, full_times array<bigint>, full_ids array<bigint>, alert_time bigint, alert_id bigint")
_ARRIVING = ("time", "update_id", "opening", "hour", "increment", "step")
_NONE = -(1 << 62)

# So many updates of a match are kept under one key, ``_WHOLE`` instead of an hour:
# each key read or written is a call to the state store.
KEPT_WHOLE = 1000
_WHOLE = _NONE


class MatchShares(StatefulProcessor):
    """State of one match; emits its changed shares, or its changed alert."""

    def __init__(self, alerts: bool):
        self.alerts, self.kept_whole = alerts, KEPT_WHOLE

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.updates = handle.getMapState("updates", "hour bigint", _UPDATES)
        self.match = handle.getValueState("match", _MATCH)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        new: dict[int, dict[int, tuple]] = {}
        firsts = []
        for row in rows:
            time, update, opening, hour, increment, step = (row[c] for c in _ARRIVING)
            new.setdefault(hour, {})[update] = (time, update, None if increment != increment else increment, step, _NONE)
            firsts.append((time, update, opening))
        first = min(firsts)
        old_alert, known = (_NONE, _NONE), {}
        kept = self.match.get()
        if kept is not None:
            *before, hours, starts, ends, full_times, full_ids, alert_time, alert_id = kept
            first, old_alert = min(first, tuple(before)), (alert_time, alert_id)
            known = {h: row for h, *row in zip(hours, starts, ends, full_times, full_ids)}
        read: dict[int, list[tuple]] = {}
        if not known or _WHOLE in known:
            whole = list(zip(*self.updates.getValue((_WHOLE,)))) if known else []
            if len(whole) + sum(map(len, new.values())) <= self.kept_whole:
                read, new = {_WHOLE: whole}, {_WHOLE: {u: row for rows_of in new.values() for u, row in rows_of.items()}}
            elif known:
                self.updates.removeKey((_WHOLE,))
                known = {}
                for row in whole:
                    read.setdefault(row[0] // (SALES_SLICE * 1_000_000), []).append(row)
        share, changed = first[2], []
        for hour in sorted({*known, *new, *read}):
            if hour not in new and hour not in read and known[hour][0] == share:
                share = known[hour][1]
                continue
            held = read.get(hour) or (list(zip(*self.updates.getValue((hour,)))) if hour in known and hour not in read else [])
            ids = {row[1] for row in held}
            held += [row for update, row in new.get(hour, {}).items() if update not in ids]
            state, start = [], share
            for time, update, increment, step, old in sorted(held, key=lambda row: row[:2]):
                share = min(FULL, share + step)
                state.append((time, update, increment, step, share))
                if share != old:
                    changed.append((update, time, increment, share))
            full = next((row[:2] for row in state if row[4] == FULL), (_NONE, _NONE))
            known[hour] = [start, share, *full]
            self.updates.updateValue((hour,), tuple(map(list, zip(*state))))
        alert = next(((time, update) for _, (_, _, time, update) in sorted(known.items()) if time != _NONE), (_NONE, _NONE))
        self.match.update((*first, *map(list, zip(*[(h, *row) for h, row in sorted(known.items())])), *alert))
        if self.alerts:
            changed = [(alert[1], alert[0], None, FULL)] if alert != old_alert else []
        for update, time, increment, share in changed:
            yield Row(update_id=update, time=time, increment=increment, share=share, match_id=key[0])

    def close(self) -> None:
        pass


def changes(updates: DataFrame, alerts: bool) -> DataFrame:
    """``update_id, time, increment, share, match_id`` of what a batch of updates changes."""
    rows = updates.select(
        "match_id", "update_id", F.unix_micros("update_time").alias("time"), F.col("increment_pct").alias("increment"),
        F.coalesce(hundredths("increment_pct"), F.lit(0).cast("bigint")).alias("step"), hundredths("opening_pct").alias("opening"),
        F.floor(F.unix_seconds("update_time") / SALES_SLICE).alias("hour"))
    return rows.groupBy("match_id").transformWithState(
        MatchShares(alerts), "update_id bigint, time bigint, increment double, share bigint, match_id bigint", "Update", "None")


def share_table(ws: Workspace) -> BatchTable:
    return BatchTable(ws, "gold", "ticket_running_share_live")


def alert_table(ws: Workspace) -> BatchTable:
    return BatchTable(ws, "gold", "ticket_sellout_alert_live")


def update_stream(ws: Workspace, max_files: int | None = None) -> DataFrame:
    return landed_stream(ws, bronze.TICKET_UPDATES, max_files)


def stream_ticket_running_share(ws: Workspace, max_files: int | None = None, stop_after=None) -> RunResult:
    """Correct the share after every update for the updates that arrived since the last run."""
    table = share_table(ws)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select("update_id", "match_id", F.timestamp_micros("time").alias("update_time"),
                                 F.col("increment").alias("increment_pct"),
                                 F.round(F.col("share") / F.lit(100.0), 2).alias("share_after")), batch_id)

    return run_foreach_batch(changes(update_stream(ws, max_files), False), table, handle, "update", stop_after, STATE_STORE)


def read_ticket_shares(ws: Workspace) -> DataFrame:
    """Current share per update id: the row written by the newest batch."""
    return share_table(ws).read_latest(SHARE_SCHEMA, "update_id")


def stream_ticket_sellout_alert(ws: Workspace, max_files: int | None = None, stop_after=None) -> RunResult:
    """Raise, move or withdraw sell-out alerts for the updates that arrived since the last run."""
    table = alert_table(ws)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sold_out = F.col("time") != _NONE
        table.write(batch.select("match_id", F.when(sold_out, F.col("update_id")).alias("sellout_update_id"),
                                 F.when(sold_out, F.timestamp_micros("time")).alias("sellout_time")), batch_id)

    return run_foreach_batch(changes(update_stream(ws, max_files), True), table, handle, "update", stop_after, STATE_STORE)


def read_sellout_alerts(ws: Workspace) -> DataFrame:
    """One alert per match that is sold out by what has arrived; withdrawn ones are left out."""
    return alert_table(ws).read_latest(ALERT_SCHEMA, "match_id").where("sellout_update_id IS NOT NULL")


# Check SQL: the alerts once all updates have arrived.
SELLOUT_ALERT_SQL = f"SELECT match_id, sellout_update_id, sellout_time FROM ({TICKET_SELLOUT_TIME_SQL})"
