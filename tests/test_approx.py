"""Estimates stay within their stated error of the exact answers."""

import pytest

from crowdlens.plans import readings, reports
from crowdlens.plans.gold import GOLD_RISK_SQL
from crowdlens.plans.silver import SILVER_CONTEXT_SQL
from tests.helpers import data_dir, duck
from tests.test_plans import plan_of


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_readings_estimate(spark, folder):
    d = data_dir(folder)
    exact = dict(((m, (n, k)) for m, n, k in duck(d).execute(
        "SELECT match_id, COUNT(*), COUNT(DISTINCT reading_id) FROM bronze_crowd_stream "
        "WHERE match_id IS NOT NULL GROUP BY 1").fetchall()))
    got = readings.approx_distinct_readings_per_match(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, distinct = exact[r.match_id]
        assert r.rows == rows and r.approx_readings <= rows
        assert abs(r.approx_readings - distinct) <= (1 if distinct < 20 else 0.05 * distinct)


def test_distinct_readings_estimate_has_small_buffers(spark):
    # A buffer of fixed size would show as hundreds of columns per match between the two steps.
    plan = plan_of(readings.approx_distinct_readings_per_match(spark, data_dir("sf0.001")))
    assert "partial_" in plan and "more fields" not in plan


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_heavy_hitters(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    total = con.execute("SELECT COUNT(*) FROM bronze_crowd_stream").fetchall()[0][0]
    shares = {m: n / total for m, n in con.execute(
        "SELECT match_id, COUNT(*) FROM bronze_crowd_stream GROUP BY 1").fetchall()}
    got = {r.match_id: r.est_share for r in readings.approx_heavy_hitter_matches(spark, d).collect()}
    for m, share in shares.items():
        if share >= 0.01:
            assert m in got
        if share < 0.005:
            assert m not in got
    for m, est in got.items():
        assert abs(est - shares[m]) <= 0.001


def _check_quantiles(values_by_group, got_rows, key, names, fractions):
    assert len(got_rows) == len(values_by_group)
    for r in got_rows:
        vals = sorted(values_by_group[r[key]])
        n = len(vals)
        prev = None
        for name, q in zip(names, fractions):
            v = r[name]
            ranks = [i for i, x in enumerate(vals, start=1) if x == v]
            assert ranks, f"{name}={v} not among the group's values"
            assert min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1
            assert prev is None or prev <= v
            prev = v


def test_pressure_quantiles(spark):
    d = data_dir("odd")
    rows = duck(d).execute(f"SELECT stadium_id, crowd_pressure FROM ({SILVER_CONTEXT_SQL}) "
                           "WHERE stadium_id IS NOT NULL AND crowd_pressure IS NOT NULL "
                           "AND NOT isnan(crowd_pressure)").fetchall()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    got = reports.approx_pressure_quantiles_by_stadium(spark, d).collect()
    for r in got:
        assert r.readings == len(groups[r.stadium_id])
    _check_quantiles(groups, got, "stadium_id", ["p50", "p90", "p99"], [0.5, 0.9, 0.99])


def test_score_quantiles(spark):
    d = data_dir("odd")
    rows = duck(d).execute(f"SELECT phase, risk_score FROM ({GOLD_RISK_SQL}) "
                           "WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)").fetchall()
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    got = reports.approx_risk_score_quantiles_by_phase(spark, d).collect()
    _check_quantiles(groups, got, "phase", ["q25", "q50", "q75", "q95"], [0.25, 0.5, 0.75, 0.95])
