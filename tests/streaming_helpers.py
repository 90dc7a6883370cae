"""Waves of bronze readings for streaming tests, cut from a test data set."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from crowdlens.sources import bronze
from crowdlens.sources.landing import append_readings, land_dimension_tables
from crowdlens.workspace import Workspace


def numbered_readings(spark, folder):
    """Readings of ``folder`` with their arrival position (small test data)."""
    r = bronze.readings(spark, folder)
    return r.withColumn("_n", F.row_number().over(Window.orderBy("ingest_time", "reading_id")))


def new_workspace(spark, folder):
    ws = Workspace.fresh(spark, "stream-test")
    land_dimension_tables(spark, folder, ws)
    return ws


def land_range(ws, numbered, start, end):
    """Append readings with arrival position in [start, end) as one batch."""
    batch = numbered.where((F.col("_n") > start) & (F.col("_n") <= end)).drop("_n")
    return append_readings(ws, batch)
