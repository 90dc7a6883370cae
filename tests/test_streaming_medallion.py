"""Incremental silver, gold and prediction streams against batch results."""

import pytest

from crowdlens.plans.gold import GOLD_RISK_SQL, score_frame
from crowdlens.plans.silver import SILVER_CONTEXT_SQL, enrich_frame
from crowdlens.sources import bronze
from crowdlens.sources.landing import append_readings, landed
from crowdlens.plans.readings import DEDUP_READINGS_SQL
from crowdlens.plans.reports import LATEST_RISK_PER_MATCH_SQL, RISK_LEVEL_COUNTS_SQL
from crowdlens.streaming import boards, medallion as med, readings as rs
from crowdlens.streaming.runner import run_append
from crowdlens.streaming.tables import BatchTable, CheckpointMismatchError, StreamTable
from tests.helpers import assert_same, data_dir, duck, spark_rows
from tests.streaming_helpers import land_range, new_workspace, numbered_readings


def batch_silver(ws):
    return enrich_frame(landed(ws, bronze.READINGS), landed(ws, bronze.MATCHES),
                        landed(ws, bronze.STADIUMS), landed(ws, bronze.RIVALRIES))


def same_rows(a, b):
    assert spark_rows(a) == spark_rows(b)


def test_runs_resume_and_refresh(spark):
    d = data_dir("odd")
    ws = new_workspace(spark, d)
    n = numbered_readings(spark, d).cache()
    land_range(ws, n, 0, 3)
    med.stream_silver(ws)
    assert med.read_silver(ws).count() == batch_silver(ws).count()
    med.stream_silver(ws)
    same_rows(med.read_silver(ws), batch_silver(ws))
    land_range(ws, n, 3, 5)
    med.stream_silver(ws)
    same_rows(med.read_silver(ws), batch_silver(ws))
    land_range(ws, n, 5, 9)
    med.full_refresh_silver(ws)
    same_rows(med.read_silver(ws), batch_silver(ws))
    # A fresh checkpoint over a sink that holds rows is refused.

    class Detached(StreamTable):
        @property
        def checkpoint(self):
            return ws.checkpoint_path("detached")

    with pytest.raises(CheckpointMismatchError):
        run_append(med.readings_stream(ws).select("reading_id"), Detached(ws, "silver", "silver_match_context"))


def test_refresh_reaches_everything_downstream(spark):
    d = data_dir("odd")
    ws = new_workspace(spark, d)
    append_readings(ws, bronze.readings(spark, d))

    def run_and_compare():
        med.stream_silver(ws)
        med.stream_gold(ws)
        boards.stream_latest_risk_per_match(ws)
        boards.stream_risk_level_counts(ws)
        same_rows(med.read_gold_stream(ws), score_frame(batch_silver(ws)))
        assert_same(boards.read_latest_risk(ws), duck(d), LATEST_RISK_PER_MATCH_SQL)
        assert_same(boards.read_risk_level_counts(ws), duck(d), RISK_LEVEL_COUNTS_SQL)

    run_and_compare()
    med.full_refresh_silver(ws)
    run_and_compare()
    med.full_refresh_gold(ws)
    run_and_compare()


def test_restart_after_a_crash_in_the_first_batch(spark, monkeypatch):
    d = data_dir("odd")
    ws = new_workspace(spark, d)
    append_readings(ws, bronze.readings(spark, d))

    def crash(self, df, batch_id, partition_by=()):
        write(self, df.limit(2), batch_id, partition_by)
        raise OSError("executor storage is gone")

    write = BatchTable.write
    monkeypatch.setattr(BatchTable, "write", crash)
    with pytest.raises(Exception, match="storage is gone"):
        rs.stream_dedup_readings(ws)
    monkeypatch.undo()
    rs.stream_dedup_readings(ws)
    assert_same(rs.read_dedup(ws), duck(d), DEDUP_READINGS_SQL)
    # A planned batch without a commit, as a crash in the file sink leaves it.
    table = med.silver_table(ws)
    ws.touch(f"{table.sink}/part-00000-left-over.parquet", "cut off")
    ws.mkdirs(f"{table.checkpoint}/offsets/0")
    table.prepare_run()


def test_windows_are_written_by_the_stream(spark):
    d = data_dir("odd")
    ws = new_workspace(spark, d)
    append_readings(ws, bronze.readings(spark, d))
    rs.end_input(ws)
    assert rs.read_hourly(ws).count() == rs.read_sessions(ws).count() == 0
    rs.stream_hourly_match_risk(ws)
    rs.stream_match_risk_sessions(ws)
    assert_same(rs.read_hourly(ws), duck(d), rs.HOURLY_MATCH_RISK_SQL)
    assert_same(rs.read_sessions(ws), duck(d), rs.MATCH_RISK_SESSIONS_SQL)


def test_stop_mid_run_then_resume_equals_batch(spark):
    d = data_dir("odd")
    ws = new_workspace(spark, d)
    n = numbered_readings(spark, d).cache()
    total = n.count()
    cuts = [0, total // 3, 2 * total // 3, total]
    for i in range(3):
        land_range(ws, n, cuts[i], (cuts[i] + cuts[i + 1]) // 2)
        land_range(ws, n, (cuts[i] + cuts[i + 1]) // 2, cuts[i + 1])
        # Stop after the first micro-batch of each run, then resume.
        med.stream_silver(ws, max_files=1, stop_after=lambda q: len(q.recentProgress) >= 1)
        med.stream_silver(ws, max_files=1)
    assert_same(med.read_silver(ws), duck(d), SILVER_CONTEXT_SQL)
    med.stream_gold(ws, max_files=2)
    med.stream_gold(ws)
    assert_same(med.read_gold_stream(ws), duck(d), GOLD_RISK_SQL)
    same_rows(med.read_gold_stream(ws), score_frame(batch_silver(ws)))
