"""Comparing the saved versions of the risk classifier, and putting the best live.

All versions predict the same held-out readings in one pass over them. What the
pass leaves is a count per version, true and predicted level, from which every
metric follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.risk import FEATURES
from crowdlens.ml.model import (MODEL_NAME, decode, load_model, metrics_from_confusion, model_versions, scoreable,
                                set_live_version, split_column)
from crowdlens.workspace import Workspace

RESAMPLES = 1000
METRICS = ("accuracy", "weighted_f1")


def held_out_predictions(ws: Workspace, gold: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """``reading_id, risk_level, version, predicted`` for every held-out gold row and saved version."""
    rows = (scoreable(gold).where(split_column() == "test")
            .select("reading_id", "risk_level", *[F.col(c).alias(c) for c in FEATURES]))
    predicted = []
    for version in model_versions(ws, name):
        model, _ = load_model(ws, name, version)
        _, assembler, forest = model.stages
        column = f"prediction_{version}"
        rows = (forest.copy({forest.predictionCol: column}).transform(assembler.transform(rows))
                .drop("features", "rawPrediction", "probability"))
        predicted.append(F.struct(F.lit(version).alias("version"), decode(model, column).alias("predicted")))
    if not predicted:
        raise LookupError(f"no saved version of model {name!r}")
    return rows.select("reading_id", "risk_level", F.explode(F.array(*predicted)).alias("p")).select(
        "reading_id", "risk_level", "p.*")


def metrics_of(counts: dict[tuple, int]) -> tuple[float | None, float | None]:
    """Accuracy and weighted F1 of counts by (true level, predicted level); null without rows."""
    # Added up in a fixed order, so versions that predict alike get equal metrics.
    conf = sorted(((true, predicted or "", n) for (true, predicted), n in counts.items() if n), key=lambda c: c[:2])
    return metrics_from_confusion(conf) if conf else (None, None)


def promote_best_model(ws: Workspace, gold: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """Compare all saved versions and put the best live: the greatest weighted
    F1, then the greater accuracy, then the lower version.

    One row per version. Nothing is retrained or deleted, and inference that
    names no version uses the live one from now on.
    """
    counts: dict[int, dict] = {v: {} for v in model_versions(ws, name)}
    for r in held_out_predictions(ws, gold, name).groupBy("version", "risk_level", "predicted").count().collect():
        counts[r.version][r.risk_level, r.predicted] = r["count"]
    found = [(version, sum(cells.values()), *metrics_of(cells)) for version, cells in counts.items()]
    best = max(found, key=lambda row: (row[3] or 0.0, row[2] or 0.0, -row[0]))[0]
    set_live_version(ws, best, name)
    return ws.spark.createDataFrame([(*row, row[0] == best) for row in found],
                                    "version int, test_rows bigint, accuracy double, weighted_f1 double, live boolean")


def drawn_times(reading_ids: np.ndarray, resamples: int) -> np.ndarray:
    """How often each resample draws each reading: a row per reading.

    Drawing n of n readings with replacement draws each about Poisson(1) times,
    independently. The generator starts from the reading's id, so the draws
    don't depend on where or when a reading is processed.
    """
    source = np.random.Philox(key=0)
    draw, state = np.random.Generator(source), source.state
    times = np.empty((len(reading_ids), resamples), np.int64)
    for row, reading_id in zip(times, reading_ids):
        # Starting one generator anew takes far less time than making one per reading.
        state["state"]["key"][0] = int(reading_id) & (1 << 64) - 1
        source.state = state
        row[:] = draw.poisson(1.0, resamples)
    return times


def metric_confidence(ws: Workspace, gold: DataFrame, name: str = MODEL_NAME, resamples: int = RESAMPLES) -> DataFrame:
    """95 % intervals of accuracy and weighted F1 for every saved version.

    All resamples are counted in the pass that predicts: tasks add up how often
    each draws a true and a predicted level together.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                rows = batch.slice(at, 4096).to_pandas()
                ids, place = np.unique(rows["reading_id"].to_numpy(), return_inverse=True)
                # The first column is the data as they are.
                times = np.insert(drawn_times(ids, resamples), 0, 1, axis=1)
                for cell, members in rows.groupby(["version", "risk_level", "predicted"], dropna=False).indices.items():
                    cells[cell] = cells.get(cell, 0) + times[place[members]].sum(axis=0)
        for (version, true, predicted), n in cells.items():
            yield pa.RecordBatch.from_pydict({
                "version": pa.array([version] * len(n), pa.int32()), "risk_level": [true] * len(n),
                "predicted": pa.array([predicted] * len(n), pa.string()),
                "resample": pa.array(range(len(n)), pa.int32()), "n": pa.array(n, pa.int64())})

    predictions = held_out_predictions(ws, gold, name).withColumn("predicted", F.coalesce("predicted", F.lit("")))
    sums = (predictions.mapInArrow(count, "version int, risk_level string, predicted string, resample int, n bigint")
            .groupBy("version", "resample", "risk_level", "predicted").agg(F.sum("n").alias("n")))
    samples: dict[tuple[int, int], dict] = {}
    for r in sums.collect():  # versions x resamples x levels squared
        samples.setdefault((r.version, r.resample), {})[r.risk_level, r.predicted] = r.n
    out = []
    for version in model_versions(ws, name):
        values = [metrics_of(samples.get((version, b), {})) for b in range(resamples + 1)]
        for i, metric in enumerate(METRICS):
            drawn = [v[i] for v in values[1:] if v[i] is not None]
            low, high = map(float, np.percentile(drawn, [2.5, 97.5])) if drawn else (None, None)
            out.append((version, metric, values[0][i], low, high))
    return ws.spark.createDataFrame(out, "version int, metric string, value double, low double, high double")
