"""Gold and silver reports against their reference SQL, on clean and odd data."""

import pytest

from crowdlens.plans import reports
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (reports.risk_level_counts, reports.RISK_LEVEL_COUNTS_SQL),
    (reports.daily_level_counts, reports.DAILY_LEVEL_COUNTS_SQL),
    (reports.match_risk_summary, reports.MATCH_RISK_SUMMARY_SQL),
    (reports.latest_risk_per_match, reports.LATEST_RISK_PER_MATCH_SQL),
    (reports.first_high_risk_alert, reports.FIRST_HIGH_RISK_ALERT_SQL),
    (reports.top_risky_matches, reports.TOP_RISKY_MATCHES_SQL),
    (reports.phase_risk_profile, reports.PHASE_RISK_PROFILE_SQL),
    (reports.stadium_daily_risk, reports.STADIUM_DAILY_RISK_SQL),
    (reports.rivalry_risk_effect, reports.RIVALRY_RISK_EFFECT_SQL),
    (reports.team_risk_ranking, reports.TEAM_RISK_RANKING_SQL),
    (reports.risk_score_histogram, reports.RISK_SCORE_HISTOGRAM_SQL),
    (reports.risk_by_kickoff_offset, reports.RISK_BY_KICKOFF_OFFSET_SQL),
    (reports.city_hourly_pressure_peak, reports.CITY_HOURLY_PRESSURE_PEAK_SQL),
    (reports.expected_crowd_load, reports.EXPECTED_CROWD_LOAD_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)
