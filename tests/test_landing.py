"""Landing: typed lookups replaced whole, readings appended once under a strict schema."""

import pytest
from pyspark.sql import functions as F

from crowdlens.sources import bronze
from crowdlens.sources.landing import append_readings, land_crowd_readings, land_dimension_tables, land_files
from crowdlens.sources.tables import SchemaMismatchError, read_table
from crowdlens.workspace import Workspace
from tests.helpers import data_dir, duck


def test_dimensions_land_typed_and_replace_whole(spark):
    d = data_dir("odd")
    ws = Workspace.fresh(spark, "landing")
    first = {r.table_name: (r.row_count, r.column_count) for r in land_dimension_tables(spark, d, ws).collect()}
    again = {r.table_name: (r.row_count, r.column_count) for r in land_dimension_tables(spark, d, ws).collect()}
    con = duck(d)
    for name, cols in ((bronze.STADIUMS, 4), (bronze.MATCHES, 6), (bronze.RIVALRIES, 3)):
        n = con.execute(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert first[name] == again[name] == (n, cols)
    landed = read_table(ws, "bronze", bronze.MATCHES)
    assert dict(landed.dtypes)["stadium_id"] == "int" and dict(landed.dtypes)["match_id"] == "bigint"
    assert {r[0] for r in spark.sql("SHOW DATABASES").collect()} >= {ws.namespace(x) for x in ("bronze", "silver", "gold")}


def test_each_delivered_file_lands_once(spark, tmp_path):
    d, folder = data_dir("sf0.001"), str(tmp_path / "delivery")
    ws = Workspace.fresh(spark, "landing")
    total = bronze.readings(spark, d).count()
    assert land_crowd_readings(spark, d, ws).count() == total
    assert land_crowd_readings(spark, d, ws).count() == total
    more = bronze.readings(spark, d).limit(10)
    more.write.parquet(folder)
    assert [land_files(ws, bronze.READINGS, folder) for _ in range(2)] == [10, 0]
    more.limit(4).write.mode("append").parquet(folder)
    assert [land_files(ws, bronze.READINGS, folder) for _ in range(2)] == [4, 0]
    assert append_readings(ws, more.limit(5)) == 5
    assert read_table(ws, "bronze", bronze.READINGS).count() == total + 19


def test_batch_with_other_types_is_rejected_whole(spark):
    d = data_dir("sf0.001")
    ws = Workspace.fresh(spark, "landing")
    good = bronze.readings(spark, d)
    append_readings(ws, good.limit(3))
    bad = good.withColumn("match_id", F.col("match_id").cast("double") + F.lit(0.7))
    with pytest.raises(SchemaMismatchError):
        append_readings(ws, bad)
    assert read_table(ws, "bronze", bronze.READINGS).count() == 3


def test_a_file_with_other_columns_lands_no_row(spark, tmp_path):
    d, folder = data_dir("sf0.001"), str(tmp_path / "new delivery")
    ws, rows = Workspace.fresh(spark, "landing"), bronze.readings(spark, d).limit(40).coalesce(1)
    rows.limit(5).write.parquet(folder)
    assert land_files(ws, bronze.READINGS, folder) == 5
    rows.limit(7).withColumnRenamed("crowd_pressure", "pressure").write.mode("append").parquet(folder)
    rows.limit(6).drop("source").write.mode("append").parquet(folder)
    rows.limit(11).write.mode("append").parquet(folder)
    rows.limit(3).withColumn("match_id", F.col("match_id").cast("string")).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatchError) as error:
        land_files(ws, bronze.READINGS, folder)
    assert str(error.value).count("batch schema") == 3
    assert read_table(ws, "bronze", bronze.READINGS).count() == 16
    assert land_files(ws, bronze.READINGS, folder) == 0


def test_tables_by_name_in_two_workspaces(spark):
    from crowdlens.sources.tables import create_table, drop_tables, overwrite_table, query_tables

    src = bronze.stadiums(spark, data_dir("sf0.001"))
    a, b = Workspace.fresh(spark, "catalog"), Workspace.fresh(spark, "catalog")
    overwrite_table(src, a, "bronze", "stadium_copy")
    overwrite_table(src.limit(3), b, "bronze", "stadium_copy")
    count = "SELECT COUNT(*) AS n FROM bronze.stadium_copy"
    assert [query_tables(ws, count).first().n for ws in (a, b, a)] == [src.count(), 3, src.count()]
    assert drop_tables(a, ["bronze.stadium_copy", "bronze.never_made"]) == ["bronze.stadium_copy", "bronze.never_made"]
    create_table(a, "bronze", "stadium_copy", src.schema)
    assert [query_tables(ws, count).first().n for ws in (a, b)] == [0, 3]


def test_dimension_landing_report_matches_sql(spark):
    from crowdlens.sources.landing import LAND_DIMENSION_TABLES_SQL
    from tests.helpers import assert_same

    d = data_dir("odd")
    assert_same(land_dimension_tables(spark, d, Workspace.fresh(spark, "landing")), duck(d),
                LAND_DIMENSION_TABLES_SQL)
