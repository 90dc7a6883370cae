"""Properties checked on generated inputs against brute-force versions."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from crowdlens.plans import silver, ticketing

BASE = datetime(2026, 6, 1, 12, 0, 0)

update_rows = st.lists(
    st.tuples(st.integers(1, 3),                      # match
              st.integers(0, 400),                    # minutes after base (ties occur)
              st.one_of(st.none(), st.integers(-5, 5))),  # increment in hundredths
    min_size=1, max_size=40)


def brute_force_shares(rows, openings):
    """Step the share update by update, in (time, id) order, in hundredths."""
    out = {}
    by_match = {}
    for uid, (m, minute, inc) in enumerate(rows, start=1):
        by_match.setdefault(m, []).append((minute, uid, inc))
    for m, ups in by_match.items():
        share = openings[m]
        for minute, uid, inc in sorted(ups):
            share = min(100, share + (inc or 0))
            out[uid] = share / 100
    return out


@settings(max_examples=8, deadline=None)
@given(rows=update_rows, openings=st.tuples(*[st.integers(30, 99)] * 3))
def test_running_share_equals_stepping(spark, rows, openings):
    opening = {i + 1: openings[i] for i in range(3)}
    data = [(uid, m, BASE + timedelta(minutes=minute), opening[m] / 100,
             None if inc is None else inc / 100, "app")
            for uid, (m, minute, inc) in enumerate(rows, start=1)]
    df = spark.createDataFrame(data, "update_id bigint, match_id bigint, update_time timestamp, "
                                     "opening_pct double, increment_pct double, channel string")
    got = {r.update_id: r.share_after for r in ticketing.running_share_frame(df).collect()}
    assert got == brute_force_shares(rows, opening)


@settings(max_examples=5, deadline=None)
@given(match_ids=st.lists(st.one_of(st.none(), st.integers(1, 6)), min_size=1, max_size=30))
def test_unique_lookups_keep_row_count(spark, match_ids):
    readings = spark.createDataFrame(
        [(i, m, BASE, 0.5, 0.5, 5.0) for i, m in enumerate(match_ids)],
        "reading_id bigint, match_id bigint, event_time timestamp, tickets_sold_pct double, "
        "crowd_pressure double, weather_risk double")
    matches = spark.createDataFrame([(m, f"T{m}", f"T{m + 1}", "Group", m % 3) for m in range(1, 5)],
                                    "match_id bigint, team_a string, team_b string, phase string, stadium_id int")
    stadiums = spark.createDataFrame([(s, f"S{s}", "C", 1000) for s in range(0, 2)],
                                     "stadium_id int, stadium string, city string, capacity bigint")
    rivalries = spark.createDataFrame([(f"T{m}", f"T{m + 1}", 3) for m in range(1, 3)],
                                      "team_a string, team_b string, rivalry_score bigint")
    out = silver.enrich_frame(readings, matches, stadiums, rivalries)
    assert out.count() == len(match_ids)
