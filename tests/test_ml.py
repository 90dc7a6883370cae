"""Risk classifier: split, label order, store, metrics and scoring."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from crowdlens.ml import model as ml
from crowdlens.plans.gold import gold_frame
from crowdlens.workspace import Workspace
from tests.helpers import assert_same, data_dir, duck

SQL_CASES = [
    (ml.holdout_split, ml.HOLDOUT_SPLIT_SQL),
    (ml.label_index_order, ml.LABEL_INDEX_ORDER_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), duck(d), sql)


def test_split_share_and_stability(spark):
    d = data_dir("sf0.01")
    split = ml.holdout_split(spark, d)
    total = split.count()
    test = split.where("split = 'test'").count()
    assert abs(test / total - 0.2) < (0.01 if total >= 10_000 else 0.03)
    again = ml.holdout_split(spark, d).repartition(7)
    assert split.exceptAll(again).count() == 0


def test_metrics_from_confusion_worked_example(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]
    conf = {}
    for p in pairs:
        conf[p] = conf.get(p, 0) + 1
    acc, f1 = ml.metrics_from_confusion([(t, q, n) for (t, q), n in conf.items()])
    assert acc == pytest.approx(0.5)
    assert f1 == pytest.approx(7 / 15)
    df = spark.createDataFrame(pairs, "label double, prediction double")
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert acc == pytest.approx(ev.setMetricName("accuracy").evaluate(df))
    assert f1 == pytest.approx(ev.setMetricName("f1").evaluate(df))


@pytest.fixture(scope="module")
def trained(spark):
    d = data_dir("sf0.001")
    ws = Workspace.fresh(spark, "ml-test")
    first = ml.train_risk_classifier(spark, d, ws).collect()[0]
    second = ml.train_risk_classifier(spark, d, ws).collect()[0]
    return d, ws, first, second


def test_training_runs_and_versions(spark, trained):
    d, ws, first, second = trained
    assert (first.model_version, second.model_version) == (1, 2)
    assert first.model_type == "RandomForest" and first.num_trees == 20
    usable = ml.scoreable(gold_frame(spark, d))
    assert first.train_rows + first.test_rows == usable.count()
    majority = (usable.withColumn("split", ml.split_column()).where("split = 'test'")
                .groupBy("risk_level").count().agg({"count": "max"}).collect()[0][0])
    assert first.accuracy > majority / first.test_rows
    reg = ml.registry_frame(ws).orderBy("version").collect()
    assert [(r.version, r.run_id) for r in reg] == [(1, first.run_id), (2, second.run_id)]
    with pytest.raises(LookupError):
        ml.load_model(ws, ml.MODEL_NAME, 3)


def test_reloaded_version_scores_the_same(spark, trained):
    d, ws, _, _ = trained
    gold = gold_frame(spark, d)
    keep = ("reading_id", "match_id", "risk_level")
    m1, _ = ml.load_model(ws, ml.MODEL_NAME, 1)
    signature = ml.stored_signature(ws, ml.MODEL_NAME, 1)
    a = ml.predict_frame(m1, gold, keep, signature)
    m1b, _ = ml.load_model(ws, ml.MODEL_NAME, 1)
    b = ml.predict_frame(m1b, gold, keep, signature)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    labels = ml.label_index_order(spark, d).orderBy("label_index").collect()
    decode = {float(r.label_index): r.risk_level for r in labels}
    for r in a.select("prediction", "predicted_risk_level").distinct().collect():
        assert decode[r.prediction] == r.predicted_risk_level
    agree = a.where("risk_level = predicted_risk_level").count() / a.count()
    top = max(r.rows for r in labels) / sum(r.rows for r in labels)
    assert agree > top


def test_store_keeps_signature_and_example(spark, trained):
    d, ws, _, _ = trained
    path = ml.model_path(ws, ml.MODEL_NAME, 1)
    assert_same(spark.read.parquet(f"{path}/signature"), duck(d), ml.MODEL_SIGNATURE_SQL)
    assert_same(spark.read.parquet(f"{path}/input_example"), duck(d), ml.MODEL_INPUT_EXAMPLE_SQL)
    m, _ = ml.load_model(ws, ml.MODEL_NAME, 1)
    weights = m.stages[-1].featureImportances.toArray()
    assert len(weights) == 5 and min(weights) >= 0 and abs(sum(weights) - 1) < 1e-9


def test_failed_save_leaves_no_gap(spark, trained, monkeypatch):
    d, ws, _, _ = trained
    before = ml.model_versions(ws)

    def fail(*args):
        raise OSError("storage is gone")

    monkeypatch.setattr(ws, "touch", fail)
    with pytest.raises(OSError):
        ml.train_risk_classifier(spark, d, ws)
    monkeypatch.undo()
    assert ml.model_versions(ws) == before
    assert ml.train_risk_classifier(spark, d, ws).first().model_version == before[-1] + 1


def test_jobs_over_the_newest_model(spark):
    d = data_dir("sf0.001")
    con = duck(d)
    scored = ml.batch_predict_risk(spark, d)
    usable = ml.scoreable(gold_frame(spark, d)).count()
    assert scored.count() == usable and scored.where("predicted_risk_level IS NULL").count() == 0
    pairs = ml.prediction_agreement(spark, d).collect()
    assert sum(r.rows for r in pairs) == usable and sum(r.share for r in pairs) == pytest.approx(1)
    assert sum(r.rows for r in pairs if r.risk_level == r.predicted_risk_level) > 0.7 * usable
    weights = ml.forest_feature_importances(spark, d).collect()
    assert [r.position for r in weights] == [1, 2, 3, 4, 5] and sum(r.importance for r in weights) == pytest.approx(1)
    assert_same(ml.model_signature(spark, d), con, ml.MODEL_SIGNATURE_SQL)
    assert_same(ml.model_input_example(spark, d), con, ml.MODEL_INPUT_EXAMPLE_SQL)
    assert [r.version for r in ml.model_version_registry(spark, d).collect()] == [1]


def test_forest_reads_rows_that_are_dealt_out_once(spark, monkeypatch):
    class Forest(ml.RandomForestClassifier):
        def fit(self, dataset):
            plans.append(dataset._jdf.queryExecution().executedPlan().toString())
            return super().fit(dataset)

    plans = []
    monkeypatch.setattr(ml, "RandomForestClassifier", Forest)
    ml.train_risk_classifier(spark, data_dir("sf0.001"), Workspace.fresh(spark, "dealt"))
    assert "Exchange" not in plans[0].split("InMemoryRelation")[0] and "InMemoryRelation" in plans[0]
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_large_tables_get_larger_training_partitions():
    rows = (1_000, 400_000, 3_333_000, 33_330_000, 200_000_000)
    assert [ml.training_partitions(n) for n in rows] == [8, 8, 67, 100, 400]
