"""The whole medallion flow in dependency order, as one job.

land lookups -> land new readings -> stream silver -> rebuild gold -> train
-> stream predictions. Each step starts after the previous one committed and a
failure stops the flow. Stream checkpoints are kept, so a rerun processes only
readings delivered since. Training is skipped if a model version is given, or if
no reading was added since the newest version was trained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdlens.ml.model import MODEL_NAME, model_versions, train_frame
from crowdlens.plans.gold import score_frame
from crowdlens.plans.silver import SILVER_CONTEXT_SQL
from crowdlens.sources import bronze
from crowdlens.sources.landing import forget_landed, land_dimension_tables, land_files, landed
from crowdlens.sources.tables import create_layers, drop_tables, overwrite_table, query_tables
from crowdlens.streaming import medallion as med
from crowdlens.streaming.tables import Generations
from crowdlens.workspace import Workspace

STEPS = ("land_dimension_tables", "land_crowd_readings", "stream_silver_context",
         "compute_gold_risk", "train_risk_classifier", "stream_live_predictions")


def run_medallion_flow(spark: SparkSession, bronze_dir: str, workspace: Workspace | None = None,
                       model_version: int | None = None) -> DataFrame:
    """Run every step in order; one row per step with the rows it wrote."""
    ws = workspace or Workspace.for_source(spark, bronze_dir)
    create_layers(ws)
    written: list[tuple[str, int, int]] = []

    def record(step: str, rows: int) -> None:
        written.append((step, STEPS.index(step) + 1, int(rows)))

    dims = land_dimension_tables(spark, bronze_dir, ws)
    record("land_dimension_tables", sum(r.row_count for r in dims.collect()))

    record("land_crowd_readings",
           land_files(ws, bronze.READINGS, bronze.table_path(bronze_dir, bronze.READINGS)))

    before = med.count_rows(med.read_silver(ws))
    med.stream_silver(ws)
    record("stream_silver_context", med.count_rows(med.read_silver(ws)) - before)

    gold = overwrite_table(score_frame(med.read_silver(ws)), ws, "gold", "gold_match_risk")
    record("compute_gold_risk", gold.count())

    versions, version = model_versions(ws, MODEL_NAME), model_version
    trained_on = f"{ws.models_path(MODEL_NAME)}/_READINGS"  # how many readings the newest version saw
    readings = str(landed(ws, bronze.READINGS).count())
    trained = 0
    if version is not None and version not in versions:
        raise LookupError(f"model {MODEL_NAME!r} has no saved version {version}")
    if version is None and versions and ws.read_text(trained_on) == readings:
        version = versions[-1]
    if version is None:
        version = train_frame(ws, gold).collect()[0].model_version
        ws.touch(trained_on, readings)
        trained = 1
    record("train_risk_classifier", trained)

    before = med.count_rows(med.read_predictions(ws))
    med.stream_predictions(ws, version)
    record("stream_live_predictions", med.count_rows(med.read_predictions(ws)) - before)
    return spark.createDataFrame(written, "step string, step_order int, rows_written bigint")


LAYER_TABLES = (("bronze", bronze.STADIUMS), ("bronze", bronze.MATCHES), ("bronze", bronze.RIVALRIES),
                ("bronze", bronze.READINGS), ("silver", "silver_match_context"), ("gold", "gold_match_risk"),
                ("gold", "live_match_predictions"))


def layer_table_inventory(ws: Workspace) -> DataFrame:
    """What each layer table holds, read by name in SQL, streamed tables included."""
    rows = [(layer, table, query_tables(ws, f"SELECT * FROM {layer}.{table}")) for layer, table in LAYER_TABLES]
    return ws.spark.createDataFrame([(layer, table, df.count(), len(df.columns)) for layer, table, df in rows],
                                    "layer string, table_name string, row_count bigint, column_count int")


def reset_layer_tables(ws: Workspace) -> None:
    """Start clean: empty the landed and streamed tables and forget every
    stream position. Saved models and delivered files stay."""
    drop_tables(ws, [f"bronze.{name}" for name in (*bronze.DIMENSIONS, bronze.READINGS)])
    forget_landed(ws, bronze.READINGS)
    for layer in ("silver", "gold"):
        for name in ws.list_names(ws.stream_path(layer, "")):
            Generations(ws, layer, name).clear()


# Check SQL: rows written by each step of a first run in an empty workspace.
RUN_MEDALLION_FLOW_SQL = f"""
WITH silver AS ({SILVER_CONTEXT_SQL}),
scoreable AS (
  SELECT * FROM silver
  WHERE tickets_sold_pct IS NOT NULL AND NOT isnan(tickets_sold_pct)
    AND crowd_pressure IS NOT NULL AND NOT isnan(crowd_pressure)
    AND weather_risk IS NOT NULL AND NOT isnan(weather_risk)
    AND rivalry_score IS NOT NULL AND importance_score IS NOT NULL AND NOT isnan(importance_score))
SELECT 'land_dimension_tables' AS step, CAST(1 AS INTEGER) AS step_order,
       (SELECT COUNT(*) FROM bronze_stadiums) + (SELECT COUNT(*) FROM bronze_matches)
       + (SELECT COUNT(*) FROM bronze_rivalries) AS rows_written
UNION ALL SELECT 'land_crowd_readings', 2, (SELECT COUNT(*) FROM bronze_crowd_stream)
UNION ALL SELECT 'stream_silver_context', 3, (SELECT COUNT(*) FROM silver)
UNION ALL SELECT 'compute_gold_risk', 4, (SELECT COUNT(*) FROM silver)
UNION ALL SELECT 'train_risk_classifier', 5, 1
UNION ALL SELECT 'stream_live_predictions', 6, (SELECT COUNT(*) FROM scoreable)
"""
