"""Lookup joins beyond the broadcast bound: nothing is lost, and large lookups stay off the driver."""

from collections import Counter

from pyspark.sql import functions as F

from crowdlens.ml.model import holdout_split
from crowdlens.operators import lookup
from crowdlens.plans.silver import SILVER_CONTEXT_SQL
from crowdlens.sources import bronze
from crowdlens.sources.landing import append_readings, land_dimension_tables
from crowdlens.streaming import boards
from crowdlens.streaming.medallion import read_silver, stream_gold, stream_silver
from crowdlens.workspace import Workspace
from tests.helpers import assert_same, data_dir, duck
from tests.test_plans import plan_of


def _readings(spark, n: int = 6000):
    # A third of the rows share key 7, a sixth have none, the others are spread thin.
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 6 == 1, None).otherwise(F.col("id") + 100)
    return spark.range(n).select(F.col("id").alias("reading_id"), key.cast("bigint").alias("match_id"))


def test_large_lookup_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    names = spark.range(5000).select(F.col("id").alias("match_id"))
    plan = plan_of(lookup.lookup_join(_readings(spark), names, ["match_id"], "reading_id"), "simple")
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_large_kickoff_table_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    gold = _readings(spark).select("*", F.timestamp_seconds("reading_id").alias("event_time"), F.lit("High").alias("risk_level"))
    matches = spark.range(5000).select(F.col("id").alias("match_id"), F.timestamp_seconds(F.lit(3000)).alias("kickoff"))
    board = boards.kickoff_window_state(gold, matches)
    assert "Broadcast" not in plan_of(board, "simple")
    counts = {r.match_id: r.high_before + r.high_after for r in board.collect()}
    # Match 7 has every third reading, of the hour before second 3000 and the hour after it.
    assert counts[7] == 2000 and counts[102] == 1


def test_only_frequent_keys_are_dealt_out(spark):
    rows = _readings(spark)
    frequent = lookup.frequent_keys(rows, ["match_id"])
    names = spark.createDataFrame([(7, "a"), (7, "b"), (102, "c"), (None, "d")], "match_id bigint, name string")
    joined = lookup.dealt_join(rows, names, ["match_id"], "reading_id", "left", frequent)
    assert Counter(r.name for r in joined.collect()) == {"a": 2000, "b": 2000, "c": 1, None: 3999}
    hashed = {r.match_id: r.h for r in names.select("match_id", F.xxhash64("match_id").alias("h")).collect()}
    assert hashed[7] in frequent and hashed[None] in frequent and len(frequent) <= 500


def test_large_joins_are_dealt_out_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "ROWS_A_TASK", 100)
    names = spark.range(5000).select(F.col("id").alias("match_id"))
    joined = lookup.lookup_join(_readings(spark), names, ["match_id"], "reading_id")
    assert joined.rdd.getNumPartitions() == 60 and joined.count() == 6000
    d = data_dir("sf0.001")
    assert holdout_split(spark, d).rdd.getNumPartitions() == -(-bronze.readings(spark, d).count() // 100)


def test_kept_lookup_is_not_shuffled_again(spark):
    kept = []
    names = spark.range(5000).select(F.col("id").alias("match_id"), F.lit("a").alias("name"))
    joined = lookup.dealt_join(_readings(spark), names, ["match_id"], "reading_id", "left", [], kept=kept)
    try:
        plan = plan_of(joined, "simple")
        outside = plan[plan.index("SortMergeJoin"):plan.index("InMemoryRelation")]
        assert outside.count("Exchange") == 1  # that of the readings
        assert joined.where("name IS NOT NULL").count() == _readings(spark).where("match_id < 5000").count()
    finally:
        kept[0].unpersist()


def test_streams_with_large_lookups(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    d = data_dir("sf0.001")
    ws = Workspace.fresh(spark, "large-lookups")
    land_dimension_tables(spark, d, ws)
    append_readings(ws, bronze.readings(spark, d).repartition(3))
    stream_silver(ws, max_files=1)
    assert_same(read_silver(ws), duck(d), SILVER_CONTEXT_SQL)
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    stream_gold(ws)
    boards.stream_kickoff_window_board(ws)
    assert_same(boards.read_kickoff_window_board(ws), duck(d), boards.KICKOFF_WINDOW_BOARD_SQL)
