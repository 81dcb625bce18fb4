"""Evaluation operators: hand-worked example and reference SQL."""

import pytest
from pyspark.sql import functions as F

from rentlens.operators import metrics as M
from rentlens.plans import scoring as plans
from tests.conftest import DATASETS, assert_matches_sql, data_dir

CASES = [
    (plans.accuracy_at_threshold, plans.ACCURACY_AT_THRESHOLD_SQL),
    (plans.classification_report, plans.CLASSIFICATION_REPORT_SQL),
    (plans.hard_label_auc, plans.HARD_LABEL_AUC_SQL),
    (plans.roc_curve, plans.ROC_CURVE_SQL),
    (plans.precision_recall_curve, plans.PRECISION_RECALL_CURVE_SQL),
    (plans.roc_auc, plans.ROC_AUC_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, dataset, plan, sql):
    base = data_dir(dataset)
    assert_matches_sql(plan(spark, base), sql, base)


@pytest.fixture
def example(spark):
    rows = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.4), (0, 0.3), (0, 0.1)]
    return M.with_prediction(spark.createDataFrame(rows, "label int, score double"))


def test_hand_worked_metrics(example):
    assert M.accuracy(example).first()["accuracy"] == pytest.approx(2 / 3)
    assert M.weighted_f1(example).first()["weighted_f1"] == pytest.approx(2 / 3)
    assert M.hard_label_auc(example).first()["auc"] == pytest.approx(2 / 3)
    assert M.roc_auc(example).first()["auc"] == pytest.approx(5 / 6)
    roc = {r["threshold"]: (r["fpr"], r["tpr"]) for r in M.roc_curve(example).collect()}
    assert roc[0.9] == pytest.approx((0, 1 / 3))
    assert roc[0.8] == pytest.approx((1 / 3, 2 / 3))
    assert roc[0.4] == pytest.approx((1 / 3, 1))
    assert roc[0.3] == pytest.approx((2 / 3, 1))
    assert roc[0.1] == pytest.approx((1, 1))
    pr = {r["threshold"]: (r["precision"], r["recall"])
          for r in M.precision_recall_curve(example).collect()}
    assert [pr[t][0] for t in (0.9, 0.8, 0.4, 0.3, 0.1)] == pytest.approx([1, 2 / 3, 3 / 4, 3 / 5, 1 / 2])
    assert [pr[t][1] for t in (0.9, 0.8, 0.4, 0.3, 0.1)] == pytest.approx([1 / 3, 2 / 3, 1, 1, 1])


def test_running_totals_across_many_buckets(spark):
    n = 5000
    df = spark.range(n).select(
        (F.col("id") % 997).cast("double").alias("s"), F.lit(1).alias("c")
    ).groupBy("s").agg(F.sum("c").alias("c"))
    out = M.running_totals_desc(df, "s", ["c"], buckets=16).collect()
    counts = {r["s"]: r["c"] for r in df.collect()}
    for r in out:
        assert r["cum_c"] == sum(v for k, v in counts.items() if k >= r["s"])


def test_single_class_gives_null_auc(spark):
    df = M.with_prediction(spark.createDataFrame([(1, 0.2), (1, 0.7)], "label int, score double"))
    row = M.roc_auc(df).first()
    assert row["negatives"] == 0 and row["auc"] is None
    assert M.hard_label_auc(df).first()["auc"] is None


def test_empty_scores_give_empty_curves(spark):
    from rentlens.operators import metrics

    empty = spark.createDataFrame([], "label int, score double")
    assert metrics.roc_curve(empty).count() == metrics.precision_recall_curve(empty).count() == 0
    assert tuple(metrics.roc_auc(empty).first()) == (0, 0, None)
