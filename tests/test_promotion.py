"""Comparing model versions: metrics, the live version and their intervals."""

import math

import numpy as np
import pytest

from crowdlens.ml import model as ml, promotion
from crowdlens.plans.gold import gold_frame
from crowdlens.workspace import Workspace
from tests.helpers import data_dir, spark_rows


@pytest.fixture(scope="module")
def versions(spark):
    """Three versions; the first and last are trained alike."""
    ws, gold = Workspace.fresh(spark, "promotion-test"), gold_frame(spark, data_dir("sf0.001"))
    for trees in (5, 1, 5):
        ml.train_frame(ws, gold, num_trees=trees)
    return ws, gold


def test_best_version_goes_live_and_stays(spark, versions):
    ws, gold = versions
    assert ml.live_version(ws) is None and ml.load_model(ws)[1].version == 3
    rows = promotion.promote_best_model(ws, gold).orderBy("version").collect()
    logged = {r.model_version: r for r in spark.read.parquet(ws.runs_path(ml.MODEL_NAME)).collect()}
    for r in rows:  # the same held-out rows as when each version was trained
        run = logged[r.version]
        assert r.test_rows == run.test_rows and r.accuracy == pytest.approx(run.accuracy)
        assert r.weighted_f1 == pytest.approx(run.weighted_f1)
    assert (rows[0].accuracy, rows[0].weighted_f1) == (rows[2].accuracy, rows[2].weighted_f1)
    best = max(rows, key=lambda r: (r.weighted_f1, r.accuracy, -r.version)).version
    assert [r.version for r in rows if r.live] == [best] and best != 3
    assert ml.live_version(ws) == best and ml.load_model(ws)[1].version == best
    again = promotion.promote_best_model(ws, gold.repartition(5)).orderBy("version").collect()
    assert again == rows and ml.model_versions(ws) == [1, 2, 3]
    with pytest.raises(LookupError):
        ml.set_live_version(ws, 9)


def test_intervals_repeat_and_cover_the_metric(spark, versions):
    ws, gold = versions
    table = promotion.metric_confidence(ws, gold, resamples=400)
    assert spark_rows(table) == spark_rows(promotion.metric_confidence(ws, gold.repartition(6), resamples=400))
    got = {(r.version, r.metric): r for r in table.collect()}
    plain = {r.version: r for r in promotion.promote_best_model(ws, gold).collect()}
    ids = ml.scoreable(gold).where(ml.split_column() == "test").select("reading_id").distinct().count()
    for (version, metric), r in got.items():
        assert r.value == pytest.approx(plain[version][metric]) and r.low <= r.value <= r.high
        p = r.value
        if metric == "accuracy" and ids * p * (1 - p) >= 20:
            assert r.high - r.low == pytest.approx(3.92 * math.sqrt(p * (1 - p) / ids), rel=0.3)
    assert got[1, "accuracy"][2:] == got[3, "accuracy"][2:]
    assert len(got) == 6


def test_draws_follow_from_the_reading_id_alone(monkeypatch):
    ids = np.array([7, 0, -3, 2**62, 7])
    want = [np.random.Generator(np.random.Philox(key=int(i) % 2**64)).poisson(1.0, 50) for i in ids]
    made, philox = [], np.random.Philox
    monkeypatch.setattr(np.random, "Philox", lambda **key: made.append(key) or philox(**key))
    assert (promotion.drawn_times(ids, 50) == want).all()
    assert len(made) == 1  # making a generator takes longer than its draws


def test_no_saved_version(spark):
    with pytest.raises(LookupError):
        promotion.promote_best_model(Workspace.fresh(spark, "promotion-test"), gold_frame(spark, data_dir("sf0.001")))
