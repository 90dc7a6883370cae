"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re

from crowdlens.operators import lookup
from crowdlens.plans import gold, reports, timelines
from tests.helpers import assert_same, data_dir, duck, settings_of


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_gold_scans_readings_once_and_broadcasts_lookups(spark):
    plan = plan_of(gold.gold_frame(spark, data_dir("sf0.001")))
    assert plan.count("bronze_crowd_stream.parquet") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_report_prunes_columns_and_aggregates_partially(spark):
    plan = plan_of(reports.match_risk_summary(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    readings_schema = [s for s in schemas if "tickets_sold_pct" in s][0]
    assert "source" not in readings_schema and "ingest_time" not in readings_schema
    assert "PushedFilters: [IsNotNull(match_id)]" in plan
    assert "partial_" in plan


def test_row_windows_run_per_slice(spark):
    # Windows over all readings are keyed by (match_id, _slice); only windows
    # over the summaries, one row per slice, are keyed by match_id alone.
    plan = plan_of(timelines.rolling_crowd_pressure(spark, data_dir("sf0.001")), "simple")
    windows = [ln for ln in plan.splitlines() if re.search(r"\bWindow \[", ln)]
    rows = [ln for ln in windows if "event_time" in ln]
    assert len(rows) >= 2 and all("_slice" in ln.split("windowspecdefinition(")[1].split("ASC")[0] for ln in rows)


def test_hot_match_is_dealt_out_when_lookups_are_large(spark, monkeypatch):
    # Between the join and the aggregate by match there has to be an exchange:
    # the join deals each match over several tasks.
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    d = data_dir("sf0.001")
    with settings_of(spark, spark__sql__autoBroadcastJoinThreshold="-1"):
        df = reports.match_risk_summary(spark, d)
        plan = plan_of(df, "simple")
        final, join = plan.index("HashAggregate"), plan.index("SortMergeJoin")
        assert "Exchange hashpartitioning(match_id" in plan[final:join]
        assert "_salt" in plan[join:]
        assert_same(df, duck(d), reports.MATCH_RISK_SUMMARY_SQL)
