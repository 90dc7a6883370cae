"""The risk formula: worked rows, monotonicity and level bands."""

from hypothesis import given, settings
from hypothesis import strategies as st

from crowdlens.functions.risk import STORM_PROFILE, importance_score, risk_level, risk_score
from crowdlens.functions.validation import failure_reason

COLS = "tickets_sold_pct double, crowd_pressure double, weather_risk double, rivalry_score bigint, phase string"


def scored(spark, rows, profile=None):
    df = spark.createDataFrame(rows, COLS).withColumn("importance_score", importance_score("phase"))
    kw = {} if profile is None else {"profile": profile}
    df = df.withColumn("risk_score", risk_score(**kw))
    return [(r.risk_score, r.risk_level) for r in
            df.withColumn("risk_level", risk_level("risk_score", **kw)).collect()]


def test_worked_rows(spark):
    rows = [(0.30, 0.10, 0.0, 1, "Group"), (1.00, 1.00, 10.0, 5, "Final"), (0.50, 0.50, 2.0, 1, "Group"),
            (0.50, 0.50, 2.6, 1, "Group"), (0.80, 0.70, 3.0, 3, "Semi"), (0.80, 0.70, 4.0, 3, "Semi"),
            (0.60, 0.50, 5.0, 1, "final"), (0.60, None, 5.0, 1, "Group"), (60.0, 0.50, 5.0, 1, "Group"),
            (0.60, float("nan"), 5.0, 1, "Group"), (0.60, 0.50, 5.0, 1, None)]
    got = scored(spark, rows)
    assert got[:7] == [(0.23, "Low"), (1.0, "High"), (0.39, "Low"), (0.4, "Medium"),
                       (0.69, "Medium"), (0.7, "High"), (0.45, "Medium")]
    assert got[7] == (None, "High")
    assert got[8] == (18.27, "High")
    assert got[9][0] != got[9][0] and got[9][1] == "High"
    assert got[10] == (0.45, "Medium")


factor = st.floats(min_value=0, max_value=1, allow_nan=False).map(lambda x: round(x, 2))


@settings(max_examples=25, deadline=None)
@given(t=factor, p=factor, w=st.integers(0, 100), r=st.integers(1, 5), bump=st.floats(0.01, 0.5))
def test_score_never_falls_when_a_factor_rises(spark, t, p, w, r, bump):
    base = (t, p, w / 10, r, "Semi")
    ups = [(t + bump, p, w / 10, r, "Semi"), (t, p + bump, w / 10, r, "Semi"),
           (t, p, w / 10 + bump, r, "Semi"), (t, p, w / 10, r + 1, "Semi"), (t, p, w / 10, r, "Final")]
    got = scored(spark, [base] + ups)
    assert all(s >= got[0][0] for s, _ in got[1:])
    order = {"Low": 0, "Medium": 1, "High": 2}
    assert all(order[lv] >= order[got[0][1]] for _, lv in got[1:])


def test_storm_profile_changes_bands(spark):
    got = scored(spark, [(0.5, 0.5, 9.0, 1, "Group")], STORM_PROFILE)
    assert got == [(0.54, "Medium")]


def test_validation_reasons_in_order(spark):
    # Made-up readings, one per rule, checked in rule order.
    rows = [(None, 2.0, 2.0, 20.0), (1, 62.0, 2.0, 20.0), (1, 0.5, float("nan"), 20.0),
            (1, 0.5, 0.5, 10.5), (1, 0.5, 0.5, 10.0), (1, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "match_id bigint, tickets_sold_pct double, crowd_pressure double, "
                                     "weather_risk double")
    got = [r[0] for r in df.select(failure_reason()).collect()]
    assert got == ["missing_match", "bad_tickets", "bad_pressure", "bad_weather", None, None]
