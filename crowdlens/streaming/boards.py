"""Live boards kept current from the gold stream: level counts, the first
High alert, the latest risk and the hours around kick-off per match.

Each is a streaming aggregation whose state is one small row per match (or
per level) in the checkpoint; every batch folds new gold rows into it and
writes the rows of the matches it touched, of which readers take the newest
per match. The aggregates are
the same order-insensitive ones as the batch reports, so the board does not
depend on how rows are cut into runs or how late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdlens.functions.risk import LEVELS, level_rank, usable_or_null
from crowdlens.functions.time import micros_between
from crowdlens.operators.lookup import lookup_join
from crowdlens.plans.gold import with_gold
from crowdlens.sources import bronze
from crowdlens.sources.landing import landed
from crowdlens.streaming.medallion import struct_of, gold_events, read_gold_stream
from crowdlens.streaming.runner import RunResult, run_foreach_batch
from crowdlens.streaming.tables import BatchTable
from crowdlens.workspace import Workspace

LEVEL_COUNTS_SCHEMA = struct_of([("risk_level", "string"), ("readings", "long"), ("share", "double")])
FIRST_HIGH_SCHEMA = struct_of([("match_id", "long"), ("first_high_time", "timestamp"),
                             ("reading_id", "long"), ("high_rows", "long")])
LATEST_SCHEMA = struct_of([("match_id", "long"), ("latest_event_time", "timestamp"),
                         ("reading_id", "long"), ("risk_score", "double"), ("risk_level", "string")])

WINDOW_SCHEMA = struct_of([("match_id", "long"), ("kickoff", "timestamp")]
                          + [(f"{level.lower()}_{side}", "long") for side in ("before", "after") for level in LEVELS])
_HOUR = 3_600_000_000


def _run_board(ws: Workspace, name: str, aggregated: DataFrame, finish, stop_after=None) -> RunResult:
    board = BatchTable(ws, "gold", name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        board.write(finish(batch), batch_id)

    return run_foreach_batch(aggregated, board, handle, output_mode="update", stop_after=stop_after)


def level_counts_state(gold: DataFrame) -> DataFrame:
    return gold.agg(F.count_if(F.col("risk_level") == "Low").alias("low"),
                    F.count_if(F.col("risk_level") == "Medium").alias("medium"),
                    F.count_if(F.col("risk_level") == "High").alias("high"))


def level_counts_rows(state: DataFrame) -> DataFrame:
    stacked = state.selectExpr(
        "stack(3, 'Low', low, 'Medium', medium, 'High', high) AS (risk_level, readings)",
        "low + medium + high AS total")
    return stacked.select("risk_level", "readings", F.try_divide("readings", "total").alias("share"))


def stream_risk_level_counts(ws: Workspace, max_files: int | None = None, stop_after=None) -> RunResult:
    return _run_board(ws, "risk_level_counts_live", level_counts_state(gold_events(ws, max_files)), level_counts_rows, stop_after)


def first_high_state(gold: DataFrame) -> DataFrame:
    high = gold.where(F.col("match_id").isNotNull() & (F.col("risk_level") == "High"))
    return high.groupBy("match_id").agg(F.min(F.struct("event_time", "reading_id")).alias("first"),
                                        F.count(F.lit(1)).alias("high_rows"))


def first_high_rows(state: DataFrame) -> DataFrame:
    return state.select("match_id", F.col("first.event_time").alias("first_high_time"),
                        F.col("first.reading_id").alias("reading_id"), "high_rows")


def stream_first_high_alert(ws: Workspace, max_files: int | None = None, stop_after=None) -> RunResult:
    return _run_board(ws, "first_high_alert_live", first_high_state(gold_events(ws, max_files)), first_high_rows, stop_after)


def latest_state(gold: DataFrame) -> DataFrame:
    g = gold.where(F.col("match_id").isNotNull())
    return g.groupBy("match_id").agg(F.max(F.struct(
        F.col("event_time"), F.col("reading_id"), level_rank("risk_level").alias("rank"),
        usable_or_null("risk_score").alias("score"), F.col("risk_level"))).alias("b"))


def latest_rows(state: DataFrame) -> DataFrame:
    return state.select("match_id", F.col("b.event_time").alias("latest_event_time"),
                        F.col("b.reading_id").alias("reading_id"), F.col("b.score").alias("risk_score"),
                        F.col("b.risk_level").alias("risk_level"))


def stream_latest_risk_per_match(ws: Workspace, max_files: int | None = None, stop_after=None) -> RunResult:
    return _run_board(ws, "latest_risk_live", latest_state(gold_events(ws, max_files)), latest_rows, stop_after)


def kickoff_window_state(gold: DataFrame, matches: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Readings per risk level in the hour before each match's latest kick-off and in the hour after it.

    For a stream, ``counted`` is the table it reads (see ``lookup_join``).
    """
    kickoffs = matches.where("kickoff IS NOT NULL").groupBy("match_id").agg(F.max("kickoff").alias("kickoff"))
    offset = micros_between("event_time", "kickoff")
    rows = lookup_join(gold, kickoffs, ["match_id"], "reading_id", "inner", counted).where(
        (offset >= -_HOUR) & (offset < _HOUR))
    return rows.groupBy("match_id").agg(
        F.max("kickoff").alias("kickoff"),
        *[F.count_if((F.col("risk_level") == level) & side).alias(f"{level.lower()}_{name}")
          for name, side in (("before", offset < 0), ("after", offset >= 0)) for level in LEVELS])


def stream_kickoff_window_board(ws: Workspace, max_files: int | None = None, stop_after=None) -> RunResult:
    """Count new gold rows into the board of the hours around kick-off.

    Kick-offs are looked up as they are now. After a match is rescheduled,
    reset the board to count its readings anew.
    """
    state = kickoff_window_state(gold_events(ws, max_files), landed(ws, bronze.MATCHES), read_gold_stream(ws))
    return _run_board(ws, "kickoff_window_risk_live", state, lambda rows: rows, stop_after)


def read_board(ws: Workspace, name: str, schema: StructType) -> DataFrame:
    return BatchTable(ws, "gold", name).read_latest(schema, schema.names[0])


def read_risk_level_counts(ws: Workspace) -> DataFrame:
    return read_board(ws, "risk_level_counts_live", LEVEL_COUNTS_SCHEMA)


def read_first_high_alert(ws: Workspace) -> DataFrame:
    return read_board(ws, "first_high_alert_live", FIRST_HIGH_SCHEMA)


def read_latest_risk(ws: Workspace) -> DataFrame:
    return read_board(ws, "latest_risk_live", LATEST_SCHEMA)


def read_kickoff_window_board(ws: Workspace) -> DataFrame:
    return read_board(ws, "kickoff_window_risk_live", WINDOW_SCHEMA)


# Check SQL: the board once all readings have arrived.
KICKOFF_WINDOW_BOARD_SQL = with_gold("""
, k AS (SELECT match_id, MAX(kickoff) AS kickoff FROM bronze_matches WHERE kickoff IS NOT NULL GROUP BY match_id),
r AS (SELECT g.match_id, k.kickoff, risk_level, event_time < k.kickoff AS early
      FROM gold g JOIN k ON g.match_id = k.match_id
      AND event_time >= k.kickoff - INTERVAL 1 HOUR AND event_time < k.kickoff + INTERVAL 1 HOUR)
SELECT match_id, kickoff,
       COUNT(*) FILTER (WHERE early AND risk_level = 'Low') AS low_before,
       COUNT(*) FILTER (WHERE early AND risk_level = 'Medium') AS medium_before,
       COUNT(*) FILTER (WHERE early AND risk_level = 'High') AS high_before,
       COUNT(*) FILTER (WHERE NOT early AND risk_level = 'Low') AS low_after,
       COUNT(*) FILTER (WHERE NOT early AND risk_level = 'Medium') AS medium_after,
       COUNT(*) FILTER (WHERE NOT early AND risk_level = 'High') AS high_after
FROM r GROUP BY match_id, kickoff
""")
