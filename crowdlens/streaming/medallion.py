"""The medallion streams: bronze readings -> silver context -> gold risk and
live predictions, each a triggered incremental run with a kept checkpoint.

Lookups are read afresh on every run and joined to the stream as static
tables (broadcast when their checked size allows), so each micro-batch is a
stateless map over new readings only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdlens.ml.model import MODEL_NAME, load_model, predict_frame, stored_signature
from crowdlens.plans.gold import score_frame
from crowdlens.plans.silver import SILVER_COLUMNS, enrich_frame
from crowdlens.sources import bronze
from crowdlens.sources.landing import landed, landed_stream
from crowdlens.streaming.runner import RunResult, run_append
from crowdlens.streaming.tables import StreamTable
from crowdlens.workspace import Workspace


def struct_of(fields: list[tuple[str, str]]) -> StructType:
    return StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": t, "nullable": True, "metadata": {}} for n, t in fields]})


SILVER_SCHEMA = struct_of([
    ("reading_id", "long"), ("stadium_id", "integer"), ("match_id", "long"),
    ("event_time", "timestamp"), ("tickets_sold_pct", "double"), ("crowd_pressure", "double"),
    ("weather_risk", "double"), ("team_a", "string"), ("team_b", "string"), ("phase", "string"),
    ("stadium", "string"), ("city", "string"), ("capacity", "long"), ("rivalry_score", "long"),
    ("importance_score", "double")])
GOLD_SCHEMA = struct_of([(f.name, f.dataType.typeName()) for f in SILVER_SCHEMA.fields]
                      + [("risk_score", "double"), ("risk_level", "string")])
PREDICTION_COLUMNS = ("reading_id", "match_id", "stadium", "event_time", "tickets_sold_pct",
                      "crowd_pressure", "weather_risk", "rivalry_score", "importance_score",
                      "prediction", "predicted_risk_level")
PREDICTION_SCHEMA = struct_of([
    ("reading_id", "long"), ("match_id", "long"), ("stadium", "string"), ("event_time", "timestamp"),
    ("tickets_sold_pct", "double"), ("crowd_pressure", "double"), ("weather_risk", "double"),
    ("rivalry_score", "long"), ("importance_score", "double"), ("prediction", "double"),
    ("predicted_risk_level", "string")])


def silver_table(ws: Workspace) -> StreamTable:
    return StreamTable(ws, "silver", "silver_match_context")


def gold_stream_table(ws: Workspace) -> StreamTable:
    return StreamTable(ws, "gold", "gold_risk_stream")


def predictions_table(ws: Workspace) -> StreamTable:
    return StreamTable(ws, "gold", "live_match_predictions")


def readings_stream(ws: Workspace, max_files: int | None = None) -> DataFrame:
    return landed_stream(ws, bronze.READINGS, max_files)


def stream_silver(ws: Workspace, max_files: int | None = None, stop_after=None) -> RunResult:
    """Enrich the readings appended since the last run and append them to silver."""
    kept: list[DataFrame] = []
    silver = enrich_frame(readings_stream(ws, max_files), landed(ws, bronze.MATCHES),
                          landed(ws, bronze.STADIUMS), landed(ws, bronze.RIVALRIES),
                          counted=landed(ws, bronze.READINGS), kept=kept)
    try:
        return run_append(silver.select(*SILVER_COLUMNS), silver_table(ws), stop_after=stop_after)
    finally:
        for lookup in kept:
            lookup.unpersist()


def full_refresh_silver(ws: Workspace, max_files: int | None = None) -> RunResult:
    """Rebuild silver from the start of the readings with current lookups.

    Sink and checkpoint move to a new generation together (nothing is lost
    or doubled). Tables fed from silver follow with their own next run.
    """
    silver_table(ws).reset()
    return stream_silver(ws, max_files)


def stream_gold(ws: Workspace, max_files: int | None = None) -> RunResult:
    """Score silver rows appended since the last run into the gold stream table."""
    src = silver_table(ws).read_stream(SILVER_SCHEMA, max_files)
    return run_append(score_frame(src), gold_stream_table(ws))


def stream_predictions(ws: Workspace, version: int | None = None, name: str = MODEL_NAME,
                       max_files: int | None = None) -> RunResult:
    """Score new silver rows into live predictions, with a pinned model version
    or else the one that is live."""
    model, saved = load_model(ws, name, version)
    src = silver_table(ws).read_stream(SILVER_SCHEMA, max_files)
    scored = predict_frame(model, src, ("reading_id", "match_id", "stadium", "event_time"),
                           stored_signature(ws, name, saved.version))
    return run_append(scored.select(*PREDICTION_COLUMNS), predictions_table(ws))


def full_refresh_predictions(ws: Workspace, version: int, name: str = MODEL_NAME) -> RunResult:
    """Rescore the whole current silver table with ``version`` into a new generation."""
    table = predictions_table(ws)
    load_model(ws, name, version)
    table.reset()
    return stream_predictions(ws, version, name)


def full_refresh_gold(ws: Workspace) -> RunResult:
    gold_stream_table(ws).reset()
    return stream_gold(ws)


def read_silver(ws: Workspace) -> DataFrame:
    return silver_table(ws).read(SILVER_SCHEMA)


def read_gold_stream(ws: Workspace) -> DataFrame:
    return gold_stream_table(ws).read(GOLD_SCHEMA)


def read_predictions(ws: Workspace) -> DataFrame:
    return predictions_table(ws).read(PREDICTION_SCHEMA).select(*PREDICTION_COLUMNS)


def gold_events(ws: Workspace, max_files: int | None = None) -> DataFrame:
    """The gold stream table read as a stream of appends."""
    return gold_stream_table(ws).read_stream(GOLD_SCHEMA, max_files)


def count_rows(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).collect()[0][0]
