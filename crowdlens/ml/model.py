"""Training, evaluating, saving and loading the risk classifier.

The label order is pinned from the level counts (most frequent first, ties
alphabetical, one spare index for unseen levels) and decoded through the
same table, so index 0 is never assumed to mean 'Low'. The split is a hash
of each reading id with the seed, so it is the same on every rerun and in
any partitioning. Accuracy and weighted F1 come from one confusion-count
aggregation (a few rows) instead of separate passes.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.risk import FEATURES, features_usable
from crowdlens.operators.lookup import tasks_for
from crowdlens.plans.gold import gold_frame, with_gold
from crowdlens.sources import bronze
from crowdlens.workspace import Workspace

MODEL_NAME = "risk_classifier"
SEED = 42
TEST_FRACTION = 0.2
NUM_TREES = 20
LABEL, PREDICTION = "label", "prediction"

# Rows of one training partition: the fewest, and as many as it may get before
# there are more than TRAINING_PARTITIONS.
ROWS_PER_PARTITION, MOST_ROWS_PER_PARTITION = 50_000, 500_000
TRAINING_PARTITIONS = 100


# -- data preparation ---------------------------------------------------------------------

def scoreable(gold: DataFrame) -> DataFrame:
    """Gold rows whose five features are all neither null nor NaN."""
    return gold.where(features_usable())


def split_column(seed: int = SEED, test_fraction: float = TEST_FRACTION, key: str = "reading_id") -> F.Column:
    """'test' or 'train' from the md5 of '<seed>:<key>', the key being a reading id by default.

    The first four hex digits give 65,536 buckets; the top ``test_fraction``
    of them is the test side. Depends only on the id and the seed.
    """
    cut = format(int(round((1 - test_fraction) * 65536)), "04x")
    h = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 4)
    return F.when(h < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def holdout_split(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Training or test side of every scoreable gold reading id."""
    tasks = tasks_for(spark, bronze.readings(spark, bronze_dir).count())
    ids = scoreable(gold_frame(spark, bronze_dir)).select("reading_id").repartition(tasks, "reading_id").distinct()
    return ids.select("reading_id", split_column().alias("split"))


HOLDOUT_SPLIT_SQL = with_gold("""
SELECT DISTINCT reading_id,
       CASE WHEN substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 4) < 'cccd' THEN 'train' ELSE 'test' END AS split
FROM gold
WHERE tickets_sold_pct IS NOT NULL AND NOT isnan(tickets_sold_pct)
  AND crowd_pressure IS NOT NULL AND NOT isnan(crowd_pressure)
  AND weather_risk IS NOT NULL AND NOT isnan(weather_risk)
  AND rivalry_score IS NOT NULL AND importance_score IS NOT NULL AND NOT isnan(importance_score)
""")


def label_order_frame(rows: DataFrame) -> DataFrame:
    """Class index per risk level: most frequent first, ties alphabetical,
    then one spare index (level null, 0 rows) for unseen levels."""
    counts = rows.groupBy("risk_level").agg(F.count(F.lit(1)).alias("rows"))
    # At most a handful of levels: this window sorts a tiny table.
    ranked = counts.withColumn("label_index", (F.row_number().over(
        Window.orderBy(F.desc("rows"), F.asc("risk_level"))) - 1).cast("int"))
    spare = ranked.agg(F.count(F.lit(1)).cast("int").alias("label_index")).select(
        "label_index", F.lit(None).cast("string").alias("risk_level"), F.lit(0).cast("bigint").alias("rows"))
    return ranked.select("label_index", "risk_level", "rows").unionByName(spare)


def label_index_order(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The classifier's label encoding over the scoreable gold rows."""
    return label_order_frame(scoreable(gold_frame(spark, bronze_dir)))


LABEL_INDEX_ORDER_SQL = with_gold("""
, s AS (SELECT * FROM gold
        WHERE tickets_sold_pct IS NOT NULL AND NOT isnan(tickets_sold_pct)
          AND crowd_pressure IS NOT NULL AND NOT isnan(crowd_pressure)
          AND weather_risk IS NOT NULL AND NOT isnan(weather_risk)
          AND rivalry_score IS NOT NULL AND importance_score IS NOT NULL AND NOT isnan(importance_score)),
c AS (SELECT risk_level, COUNT(*) AS rows FROM s GROUP BY risk_level),
r AS (SELECT CAST(row_number() OVER (ORDER BY rows DESC, risk_level) - 1 AS INTEGER) AS label_index,
             risk_level, rows FROM c)
SELECT * FROM r
UNION ALL SELECT CAST((SELECT COUNT(*) FROM c) AS INTEGER), NULL, 0
""")


def input_example_frame(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` scoreable rows by reading id, then feature values
    (a top-k, not a full sort), numbered from 1."""
    order = [F.asc("reading_id")] + [F.asc(c) for c in FEATURES]
    top = rows.select("reading_id", *FEATURES).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "reading_id", *FEATURES)


MODEL_INPUT_EXAMPLE_SQL = with_gold("""
SELECT CAST(row_number() OVER (ORDER BY reading_id, tickets_sold_pct, crowd_pressure, weather_risk,
                                        rivalry_score, importance_score) AS INTEGER) AS position,
       reading_id, tickets_sold_pct, crowd_pressure, weather_risk, rivalry_score, importance_score
FROM gold
WHERE tickets_sold_pct IS NOT NULL AND NOT isnan(tickets_sold_pct)
  AND crowd_pressure IS NOT NULL AND NOT isnan(crowd_pressure)
  AND weather_risk IS NOT NULL AND NOT isnan(weather_risk)
  AND rivalry_score IS NOT NULL AND importance_score IS NOT NULL AND NOT isnan(importance_score)
ORDER BY reading_id, tickets_sold_pct, crowd_pressure, weather_risk, rivalry_score, importance_score
LIMIT 5
""")


def signature_of(model: PipelineModel, rows: DataFrame, features: tuple[str, ...] = FEATURES) -> tuple[tuple, ...]:
    """Inputs of a model with the types it was trained on, and its output."""
    inputs = rows.select(*features).dtypes
    output = model.transform(rows.limit(0)).select(PREDICTION).dtypes
    return tuple((role, i, name, kind) for role, columns in (("input", inputs), ("output", output))
                 for i, (name, kind) in enumerate(columns, 1))


def enforce_signature(df: DataFrame, signature: tuple[tuple, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the inputs to the signature's types, in its order, keeping ``keep`` first."""
    inputs = sorted((pos, name, kind) for role, pos, name, kind in signature if role == "input")
    return df.select(*keep, *[F.col(name).cast(kind).alias(name) for _, name, kind in inputs])


def stored_signature(ws: Workspace, name: str, version: int) -> tuple[tuple, ...]:
    """The signature saved with a model version (six small rows)."""
    rows = ws.spark.read.parquet(f"{model_path(ws, name, version)}/signature").collect()
    return tuple((r.role, r.position, r.column_name, r.data_type) for r in rows)


def training_partitions(rows: int) -> int:
    """In how many partitions the forest gets its rows.

    It samples rows partition by partition, so the cut depends on the data alone
    and not on the cluster. At each depth every partition sends statistics of all
    open nodes, however few rows it has, so large tables get larger partitions.
    """
    return max(8, min(-(-rows // ROWS_PER_PARTITION), TRAINING_PARTITIONS), -(-rows // MOST_ROWS_PER_PARTITION))


# -- metrics ---------------------------------------------------------------------------------

def confusion_counts(predictions: DataFrame) -> list[tuple[float, float, int]]:
    """(label, prediction, rows) triples: at most classes² rows."""
    rows = predictions.groupBy(LABEL, PREDICTION).agg(F.count(F.lit(1)).alias("n")).collect()
    return [(float(r[LABEL]), float(r[PREDICTION]), int(r["n"])) for r in rows]


def metrics_from_confusion(conf: list[tuple[float, float, int]]) -> tuple[float, float]:
    """Accuracy and per-class F1 weighted by true class share."""
    total = sum(n for _, _, n in conf)
    if total == 0:
        return float("nan"), float("nan")
    agree = sum(n for t, p, n in conf if t == p)
    true_count: dict[float, int] = {}
    pred_count: dict[float, int] = {}
    for t, p, n in conf:
        true_count[t] = true_count.get(t, 0) + n
        pred_count[p] = pred_count.get(p, 0) + n
    f1 = 0.0
    for cls, tc in true_count.items():
        tp = sum(n for t, p, n in conf if t == cls and p == cls)
        denom = tc + pred_count.get(cls, 0)
        f1 += (tc / total) * (2 * tp / denom if denom else 0.0)
    return agree / total, f1


# -- model store ----------------------------------------------------------------------------

@dataclass(frozen=True)
class SavedModel:
    name: str
    version: int
    path: str


def model_versions(ws: Workspace, name: str = MODEL_NAME) -> list[int]:
    """Saved versions of ``name``, ascending."""
    found = []
    for entry in ws.list_names(ws.models_path(name)):
        if entry.startswith("v") and entry[1:].isdigit() and ws.exists(
                f"{ws.models_path(name)}/{entry}/_COMPLETE"):
            found.append(int(entry[1:]))
    return sorted(found)


def model_path(ws: Workspace, name: str, version: int) -> str:
    return f"{ws.models_path(name)}/v{version}"


def live_version(ws: Workspace, name: str = MODEL_NAME) -> int | None:
    """The version that is live for inference; None before one was put live."""
    text = ws.read_text(f"{ws.models_path(name)}/_LIVE")
    return int(text) if text else None


def set_live_version(ws: Workspace, version: int, name: str = MODEL_NAME) -> None:
    """Put a saved version live for inference that names no version."""
    if version not in model_versions(ws, name):
        raise LookupError(f"model {name!r} has no saved version {version}")
    if live_version(ws, name) != version:
        ws.touch(f"{ws.models_path(name)}/_LIVE", str(version))


def load_model(ws: Workspace, name: str = MODEL_NAME, version: int | None = None) -> tuple[PipelineModel, SavedModel]:
    """Load a pinned version, or without ``version`` the live one (the newest
    if none was put live)."""
    versions = model_versions(ws, name)
    if version is None:
        if not versions:
            raise LookupError(f"no saved version of model {name!r}")
        version = live_version(ws, name) or versions[-1]
    if version not in versions:
        raise LookupError(f"model {name!r} has no saved version {version}")
    path = model_path(ws, name, version)
    return PipelineModel.load(f"{path}/pipeline"), SavedModel(name, version, path)


def save_version(ws: Workspace, name: str, model: PipelineModel, example: DataFrame,
                 signature: tuple[tuple, ...], run_id: str) -> SavedModel:
    """Save the next version: written aside, then moved to its place whole,
    so a failed save uses up no version number."""
    aside = f"{ws.models_path(name)}/saving-{run_id}"
    model.write().save(f"{aside}/pipeline")
    ws.spark.createDataFrame(list(signature), "role string, position int, column_name string, data_type string"
                             ).coalesce(1).write.parquet(f"{aside}/signature")
    example.coalesce(1).write.parquet(f"{aside}/input_example")
    version = max(model_versions(ws, name), default=0) + 1
    ws.touch(f"{aside}/_COMPLETE", json.dumps({"run_id": run_id, "version": version}))
    path = model_path(ws, name, version)
    if not ws.rename(aside, path):
        raise RuntimeError(f"model {name!r}: version {version} was saved by another run meanwhile")
    return SavedModel(name, version, path)


RUNS_SCHEMA = ("run_id string, model_type string, num_trees int, model_version int, "
               "train_rows bigint, test_rows bigint, accuracy double, weighted_f1 double")


def train_frame(ws: Workspace, gold: DataFrame, name: str = MODEL_NAME,
                num_trees: int = NUM_TREES, seed: int = SEED) -> DataFrame:
    """Train, evaluate, save and log one run; returns the run's row."""
    spark = ws.spark
    found = (scoreable(gold).select("reading_id", *FEATURES, "risk_level")
             .withColumn("split", split_column(seed))).persist()
    rows = None
    try:
        order = label_order_frame(found).where(F.col("risk_level").isNotNull()).orderBy("label_index").collect()
        labels = [r["risk_level"] for r in order]
        total_rows = sum(int(r["rows"]) for r in order)
        indexer = StringIndexerModel.from_labels(labels, inputCol="risk_level", outputCol=LABEL,
                                                 handleInvalid="keep")
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        parts = training_partitions(total_rows)
        # The forest reads its rows many times over, so they are dealt out and sorted once and kept like that.
        rows = found.repartition(parts, "reading_id").sortWithinPartitions("reading_id", *FEATURES).persist()
        rows.count()
        found.unpersist()
        train, test = (rows.where(F.col("split") == side) for side in ("train", "test"))
        forest = RandomForestClassifier(labelCol=LABEL, featuresCol="features",
                                        numTrees=num_trees, seed=seed)
        fitted = forest.fit(assembler.transform(indexer.transform(train)))
        model = PipelineModel(stages=[indexer, assembler, fitted])
        conf = confusion_counts(model.transform(test))
        accuracy, f1 = metrics_from_confusion(conf)
        test_rows = sum(n for _, _, n in conf)
        train_rows = total_rows - test_rows
        run_id = uuid.uuid4().hex
        saved = save_version(ws, name, model, input_example_frame(rows), signature_of(model, rows), run_id)
    finally:
        for kept in filter(None, (found, rows)):
            kept.unpersist()
    run = spark.createDataFrame(
        [(run_id, "RandomForest", num_trees, saved.version, train_rows, test_rows, accuracy, f1)],
        RUNS_SCHEMA)
    run.coalesce(1).write.mode("append").parquet(ws.runs_path(name))
    return run


def train_risk_classifier(spark: SparkSession, bronze_dir: str, workspace: Workspace | None = None,
                          name: str = MODEL_NAME) -> DataFrame:
    """Train a 20-tree forest on the gold table and save it as a new version."""
    ws = workspace or Workspace.for_source(spark, bronze_dir)
    return train_frame(ws, gold_frame(spark, bronze_dir), name)


def ensure_model(spark: SparkSession, bronze_dir: str, workspace: Workspace | None = None,
                 name: str = MODEL_NAME) -> tuple[Workspace, int]:
    """The newest saved version for this source, training one if none exists."""
    ws = workspace or Workspace.for_source(spark, bronze_dir)
    versions = model_versions(ws, name)
    if not versions:
        train_frame(ws, gold_frame(spark, bronze_dir), name)
        versions = model_versions(ws, name)
    return ws, versions[-1]


# -- scoring ---------------------------------------------------------------------------------

def decode(model: PipelineModel, prediction: str = PREDICTION) -> F.Column:
    """The level a class index stands for; null for the spare index."""
    labels = list(model.stages[0].labels)
    return F.get(F.array(*[F.lit(x) for x in labels]), F.col(prediction).cast("int"))


def predict_frame(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...],
                  signature: tuple[tuple, ...]) -> DataFrame:
    """Scoreable rows with ``prediction`` and ``predicted_risk_level``; no
    vector or probability column remains. Works on batches and streams."""
    prepared = enforce_signature(rows.where(features_usable()), signature, keep)
    scored = model.transform(prepared)
    return scored.withColumn("predicted_risk_level", decode(model)).drop(
        "features", "rawPrediction", "probability", LABEL)


def batch_predict_risk(spark: SparkSession, bronze_dir: str, workspace: Workspace | None = None,
                       name: str = MODEL_NAME, version: int | None = None) -> DataFrame:
    """Score the whole gold table with a pinned saved model version."""
    ws, newest = ensure_model(spark, bronze_dir, workspace, name)
    model, saved = load_model(ws, name, version or newest)
    scored = predict_frame(model, gold_frame(spark, bronze_dir),
                           ("reading_id", "match_id", "risk_level"),
                           stored_signature(ws, name, saved.version))
    return scored.select("reading_id", "match_id", "risk_level", PREDICTION, "predicted_risk_level")


def agreement_frame(predictions: DataFrame) -> DataFrame:
    """Formula level against predicted level: counts and shares."""
    pairs = predictions.groupBy("risk_level", "predicted_risk_level").agg(
        F.count(F.lit(1)).alias("rows"))
    # At most levels x (levels + 1) rows: the total is a window over that tiny table.
    total = F.sum("rows").over(Window.partitionBy())
    return pairs.select("risk_level", "predicted_risk_level", "rows",
                        (F.col("rows") / total).alias("share"))


def prediction_agreement(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """How well the model imitates the business rule, as a cross-tabulation."""
    return agreement_frame(batch_predict_risk(spark, bronze_dir))


def forest_feature_importances(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Impurity-based importance of each feature in the newest forest."""
    ws, version = ensure_model(spark, bronze_dir)
    model, _ = load_model(ws, MODEL_NAME, version)
    weights = model.stages[-1].featureImportances.toArray()
    rows = [(i + 1, name, float(weights[i])) for i, name in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def model_signature(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The input and output signature stored with the newest model version."""
    ws, version = ensure_model(spark, bronze_dir)
    return spark.read.parquet(f"{model_path(ws, MODEL_NAME, version)}/signature")


MODEL_SIGNATURE_SQL = """
SELECT * FROM (VALUES ('input', 1, 'tickets_sold_pct', 'double'), ('input', 2, 'crowd_pressure', 'double'),
                      ('input', 3, 'weather_risk', 'double'), ('input', 4, 'rivalry_score', 'bigint'),
                      ('input', 5, 'importance_score', 'double'), ('output', 1, 'prediction', 'double'))
  t(role, position, column_name, data_type)
"""


def model_input_example(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """The five example input rows stored with the newest model version."""
    ws, version = ensure_model(spark, bronze_dir)
    return spark.read.parquet(f"{model_path(ws, MODEL_NAME, version)}/input_example")


def registry_frame(ws: Workspace, name: str = MODEL_NAME) -> DataFrame:
    """Saved versions of ``name`` with the run that saved each."""
    spark = ws.spark
    versions = model_versions(ws, name)
    runs = spark.read.parquet(ws.runs_path(name)).select(
        F.col("model_version").alias("version"), "run_id")
    saved = spark.createDataFrame([(name, v) for v in versions], "model_name string, version int")
    return saved.join(runs, "version", "left").select("model_name", "version", "run_id")


def model_version_registry(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """List the saved versions of the risk classifier for this source."""
    ws, _ = ensure_model(spark, bronze_dir)
    return registry_frame(ws)
