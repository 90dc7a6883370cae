"""Ticketing ledger jobs against a step-by-step recursive reference."""

import pytest

from crowdlens.plans import ticketing
from tests.helpers import assert_same, data_dir, duck

CASES = [
    (ticketing.ticket_running_share, ticketing.TICKET_RUNNING_SHARE_SQL),
    (ticketing.ticket_channel_mix, ticketing.TICKET_CHANNEL_MIX_SQL),
    (ticketing.ticket_sellout_time, ticketing.TICKET_SELLOUT_TIME_SQL),
    (ticketing.ticketing_velocity, ticketing.TICKETING_VELOCITY_SQL),
    (ticketing.ticket_share_at_reading, ticketing.TICKET_SHARE_AT_READING_SQL),
    (ticketing.ticket_sensor_divergence, ticketing.TICKET_SENSOR_DIVERGENCE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ticketing_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_capped_share_example(spark):
    # Opening 0.90, increments 0.04, 0.05, 0.03, 0.00, then a refund and a rise.
    rows = [(i + 1, 7, f"2026-06-01 10:0{i}:00", 0.90, inc, "online")
            for i, inc in enumerate([0.04, 0.05, 0.03, 0.00, -0.02, 0.01, None])]
    df = spark.createDataFrame(rows, "update_id bigint, match_id bigint, update_time string, "
                                     "opening_pct double, increment_pct double, channel string")
    df = df.withColumn("update_time", df.update_time.cast("timestamp"))
    got = [r.share_after for r in ticketing.running_share_frame(df).orderBy("update_id").collect()]
    assert got == [0.94, 0.99, 1.0, 1.0, 0.98, 0.99, 0.99]
