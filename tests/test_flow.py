"""The end-to-end flow: step order, counts and reruns without new deliveries."""

import pytest
from pyspark.errors import AnalysisException

from crowdlens.plans.flow import RUN_MEDALLION_FLOW_SQL, STEPS, reset_layer_tables, run_medallion_flow
from crowdlens.plans.silver import SILVER_CONTEXT_SQL, build_silver_context, silver_frame
from crowdlens.sources import bronze
from crowdlens.sources.landing import land_crowd_readings, land_dimension_tables
from crowdlens.sources.tables import drop_tables, query_tables, read_table
from crowdlens.streaming import medallion as med, readings as rs
from crowdlens.workspace import Workspace
from tests.helpers import assert_same, data_dir, duck, spark_rows


def test_flow_then_rerun_adds_nothing(spark):
    d = data_dir("sf0.001")
    ws = Workspace.fresh(spark, "flow-test")
    report = run_medallion_flow(spark, d, ws)
    assert_same(report, duck(d), RUN_MEDALLION_FLOW_SQL)
    first = report.orderBy("step_order").collect()
    assert [r.step for r in first] == list(STEPS)
    con = duck(d)
    silver_rows = con.execute(f"SELECT COUNT(*) FROM ({SILVER_CONTEXT_SQL})").fetchall()[0][0]
    got = {r.step: r.rows_written for r in first}
    assert got["stream_silver_context"] == silver_rows == got["compute_gold_risk"]
    assert got["stream_live_predictions"] == med.read_predictions(ws).count() > 0
    gold_before = spark_rows(read_table(ws, "gold", "gold_match_risk"))

    again = {r.step: r.rows_written for r in run_medallion_flow(spark, d, ws).collect()}
    assert again == {**got, **dict.fromkeys(("land_crowd_readings", "stream_silver_context", "train_risk_classifier",
                                             "stream_live_predictions"), 0)}
    assert spark_rows(read_table(ws, "gold", "gold_match_risk")) == gold_before
    assert read_table(ws, "bronze", bronze.READINGS).count() == bronze.readings(spark, d).count()


def test_new_files_add_exactly_their_rows(spark, tmp_path):
    d, folder = data_dir("sf0.001"), str(tmp_path)
    for name in (*bronze.DIMENSIONS, bronze.READINGS):
        bronze.read_bronze(spark, d, name).write.parquet(bronze.table_path(folder, name))
    ws = Workspace.fresh(spark, "flow-test")
    first = {r.step: r.rows_written for r in run_medallion_flow(spark, folder, ws).collect()}
    # The batch job has a silver table of its own.
    build_silver_context(spark, folder, ws)
    more = bronze.readings(spark, d).where("match_id = 1 AND crowd_pressure > 0 AND weather_risk >= 0 AND "
                                           "tickets_sold_pct > 0 AND NOT isnan(weather_risk)").limit(10)
    more.write.mode("append").parquet(bronze.table_path(folder, bronze.READINGS))
    again = {r.step: r.rows_written for r in run_medallion_flow(spark, folder, ws).collect()}
    added = silver_frame(spark, folder).count() - first["stream_silver_context"]
    assert again["land_crowd_readings"] == 10
    assert again["stream_silver_context"] == added == again["stream_live_predictions"]
    assert again["compute_gold_risk"] == first["compute_gold_risk"] + added


def test_names_work_after_batch_and_stream_jobs(spark):
    d, ws = data_dir("sf0.001"), Workspace.fresh(spark, "names-test")
    land_dimension_tables(spark, d, ws)
    land_crowd_readings(spark, d, ws)
    rows = build_silver_context(spark, d, ws).count()
    count = "SELECT COUNT(*) AS n FROM silver.silver_match_context"
    assert query_tables(ws, count).first().n == rows
    med.stream_silver(ws)
    assert query_tables(ws, count).first().n == rows
    drop_tables(ws, ["silver.silver_match_context"])
    assert med.read_silver(ws).count() == 0 and query_tables(ws, count).first().n == 0
    med.stream_silver(ws)  # from the start again
    assert query_tables(ws, count).first().n == rows
    with pytest.raises(AnalysisException):
        query_tables(ws, "SELECT * FROM silver.never_made")


def test_reset_leaves_no_old_row(spark):
    d, ws = data_dir("sf0.001"), Workspace.fresh(spark, "reset-test")
    run_medallion_flow(spark, d, ws)
    rs.stream_quarantine_readings(ws)
    reset_layer_tables(ws)
    stored = spark.read.option("recursiveFileLookup", "true").schema("reading_id bigint").parquet(f"{ws.root}/streams")
    assert stored.count() == 0
    assert read_table(ws, "bronze", bronze.READINGS).count() == 0


def test_both_sides_of_the_quarantine_start_anew(spark):
    d, ws = data_dir("odd"), Workspace.fresh(spark, "quarantine-test")
    land_crowd_readings(spark, d, ws)
    rs.stream_quarantine_readings(ws)
    before = spark_rows(rs.read_quarantine(ws))
    for table in (rs.clean_stream_table(ws), rs.quarantine_stream_table(ws)):
        table.reset()
        assert rs.read_quarantine(ws).count() == rs.read_clean(ws).count() == 0
        rs.stream_quarantine_readings(ws)
        assert spark_rows(rs.read_quarantine(ws)) == before
        assert rs.read_clean(ws).count() + len(before[1]) == bronze.readings(spark, d).count()
