"""Reading-level jobs and lookup audits against their reference SQL."""

import pytest

from crowdlens.plans import readings
from tests.helpers import assert_same, data_dir, duck


def test_quarantine_partitions_every_row_once(spark):
    from crowdlens.workspace import Workspace

    d = data_dir("odd")
    ws = Workspace.fresh(spark)
    bad = readings.quarantine_invalid_readings(spark, d, ws)
    assert_same(bad, duck(d), readings.QUARANTINE_INVALID_READINGS_SQL)
    clean = readings.clean_readings(spark, ws)
    total = duck(d).execute("SELECT COUNT(*) FROM bronze_crowd_stream").fetchall()[0][0]
    assert bad.count() + clean.count() == total
    assert clean.where("reason IS NOT NULL").count() == 0 if "reason" in clean.columns else True
