"""Models against small numpy calculations, and save/load round trips."""

import json
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from rentlens.operators import metrics
from rentlens.operators import models as ops
from rentlens.plans import jobs
from rentlens.plans import modelling as modelling_plans
from rentlens.plans import models as plans
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def prepared(spark):
    prep, encoder = plans.prepared_split(spark, data_dir("sf0.01"))
    train = prep.where(~F.col("is_test"))
    rows = train.select("label", "features_vec").collect()
    x = np.array([r["features_vec"].toArray() for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    return prep, encoder, x, y


def test_logistic_regression_reaches_the_penalised_optimum(spark, prepared):
    """Same probabilities as Newton's method on sum(log loss) + |w|^2 / 2."""
    prep, encoder, x, y = prepared
    model = ops.make_classifier("logistic_regression").fit(prep.where(~F.col("is_test")))
    a = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    w = np.zeros(a.shape[1])
    loss = lambda w: np.logaddexp(0, a @ w).sum() - y @ (a @ w) + w @ penalty @ w / 2
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a @ w)))
        step = np.linalg.lstsq((a.T * (p * (1 - p))) @ a + penalty, a.T @ (p - y) + penalty @ w, rcond=None)[0]
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert loss(got) <= loss(w) * (1 + 1e-4) + 1e-6
    assert np.allclose(1 / (1 + np.exp(-(a @ got))), 1 / (1 + np.exp(-(a @ w))), atol=0.01)


def test_linear_discriminant_matches_numpy(spark, prepared):
    prep, encoder, x, y = prepared
    model = ops.LinearDiscriminant().fit(prep.where(~F.col("is_test")))
    n = len(y)
    m = {k: x[y == k].mean(axis=0) for k in (0, 1)}
    s = sum((x[y == k] - m[k]).T @ (x[y == k] - m[k]) for k in (0, 1)) / (n - 2)
    pinv = np.linalg.pinv(s, rcond=1e-10)
    prior = {k: (y == k).mean() for k in (0, 1)}

    def d(k, v):
        return v @ pinv @ m[k] - m[k] @ pinv @ m[k] / 2 + np.log(prior[k])

    test = prep.where(F.col("is_test")).select("features_vec").collect()
    xt = np.array([r["features_vec"].toArray() for r in test])
    expected = np.array([1 / (1 + np.exp(d(0, v) - d(1, v))) for v in xt])
    got = np.array([r["probability"] for r in ops.scored_rows(
        model, prep.where(F.col("is_test"))).collect()])
    assert np.allclose(got, expected, atol=1e-6)


def test_gaussian_nb_statistics_match_numpy(spark, prepared):
    prep, encoder, x, y = prepared
    names = encoder.feature_names()
    stats = ops.gaussian_nb_statistics(prep.where(~F.col("is_test")), names).collect()
    assert len(stats) == 2 * len(names)
    priors = {r["label"]: r["prior"] for r in stats}
    assert sum(priors.values()) == pytest.approx(1.0)
    for r in stats:
        col = x[y == r["label"], names.index(r["feature"])]
        assert r["prior"] == pytest.approx((y == r["label"]).mean())
        assert r["mean"] == pytest.approx(col.mean(), abs=1e-9)
        assert r["variance"] == pytest.approx(col.var(), abs=1e-9)


def test_gaussian_nb_scores_match_numpy(spark, prepared):
    prep, _, x, y = prepared
    test = prep.where(F.col("is_test"))
    got = {r.tenancy_ref: r for r in ops.scored_rows(
        ops.make_classifier("gaussian_nb").fit(prep.where(~F.col("is_test"))), test).collect()}
    more = 1e-9 * x.var(axis=0).max()
    for r in test.collect():
        s = []
        for k in (0, 1):
            m, v = x[y == k].mean(axis=0), x[y == k].var(axis=0) + more
            s.append(np.log((y == k).mean()) - 0.5 * np.sum(
                np.log(2 * np.pi * v) + (r.features_vec.toArray() - m) ** 2 / v))
        with np.errstate(over="ignore"):
            want = 1 / (1 + np.exp(s[0] - s[1]))
        assert got[r.tenancy_ref].probability == pytest.approx(want, abs=1e-6)
        assert got[r.tenancy_ref].prediction == (got[r.tenancy_ref].probability > 0.5)


def test_gaussian_nb_of_odd_rows(spark):
    """One label only, a feature without spread, and values far outside the training rows."""
    rows = [(1, 0, Vectors.dense(1.0, 5.0)), (2, 0, Vectors.dense(2.0, 5.0)), (3, 1, Vectors.dense(9.0, 5.0))]
    train = spark.createDataFrame(rows, ["tenancy_ref", "label", "features_vec"])
    far = spark.createDataFrame([(4, 0, Vectors.dense(-1e6, 1e6))], ["tenancy_ref", "label", "features_vec"])
    model = ops.make_classifier("gaussian_nb").fit(train)
    assert 0 <= ops.scored_rows(model, far).first().probability <= 1
    single = ops.make_classifier("gaussian_nb").fit(train.where("label = 1"))
    assert ops.scored_rows(single, far).first()[2:] == (1.0, 1)


def test_group_metrics_match_plain_counts(spark):
    """Every figure of three groups with tied scores; the last group has one label only."""
    r = np.random.default_rng(2)
    rows = [(f"m{i % 3}", int(r.random() < 0.4) if i % 3 < 2 else 1, round(float(r.random()), 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "model string, label int, probability double").withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    for g in metrics.group_metrics(df, "model").collect():
        own = [(label, p) for m, label, p in rows if m == g.model]
        pos, neg = [p for label, p in own if label], [p for label, p in own if not label]
        hit = sum(p > 0.5 for p in pos) + sum(p <= 0.5 for p in neg)
        assert (g.rows, g.accuracy) == (len(own), pytest.approx(hit / len(own)))
        report = {c["class"]: c for c in metrics.classification_report(df.where(F.col("model") == g.model)).collect()}
        assert g.weighted_f1 == pytest.approx(report["weighted avg"].f1)
        assert g.macro_precision == pytest.approx(report["macro avg"].precision)
        assert g.macro_recall == pytest.approx(report["macro avg"].recall)
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        assert g.auc == (pytest.approx(wins / len(pos) / len(neg)) if neg else None)


def test_saved_model_scores_identically(spark, prepared, scratch_dir):
    prep, encoder, _, _ = prepared
    model = ops.make_classifier("random_forest", numTrees=10).fit(prep.where(~F.col("is_test")))
    pipe = PipelineModel(stages=[encoder, model])
    path = os.path.join(scratch_dir, "model")
    pipe.write().overwrite().save(path)
    table = modelling_plans.modelling_table(spark, data_dir("sf0.01"))
    before = {r["tenancy_ref"]: r["probability"] for r in jobs.score_table(pipe, table).collect()}
    after = {r["tenancy_ref"]: r["probability"]
             for r in jobs.score_table(PipelineModel.load(path), table).collect()}
    assert before == after and len(before) == table.count()


def test_command_line_train_and_predict(spark, scratch_dir):
    src = os.path.join(scratch_dir, "model_table")
    modelling_plans.write_modelling_table(spark, data_dir("sf0.01"), src)
    out, model_path = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "model")
    report = jobs.train(spark, src, out, model_path, "gradient_boosting", folds=3)
    assert report["test_auc"] >= 0.95
    assert len(report["cv_accuracy"]) == 3
    # unlabelled input for prediction
    unlabelled = os.path.join(scratch_dir, "unlabelled")
    jobs.read_modelling_csv(spark, src).drop("last_arrears_status").write.option(
        "header", "true").csv(unlabelled)
    scored_path = os.path.join(scratch_dir, "scored")
    jobs.main(["predict", unlabelled, scored_path, model_path])
    scored = spark.read.option("header", "true").csv(scored_path)
    assert scored.count() == spark.read.option("header", "true").csv(src).count()
    assert scored.columns == ["tenancy_ref", "prediction", "probability"]
    saved = json.loads(spark.read.text(os.path.join(out, "metrics")).first()["value"])
    assert saved["algorithm"] == "gradient_boosting"


def test_trained_model_is_found_again(spark, scratch_dir):
    """Train with every output, then score from the same path."""
    base, path, out = data_dir("sf0.01"), f"{scratch_dir}/model", f"{scratch_dir}/out"
    scored = plans.train_arrears_model(spark, base, "gradient_boosting", path, out, folds=2)
    test = {r.tenancy_ref: r.probability for r in scored.collect()}
    every = {r.tenancy_ref: r.probability for r in plans.score_tenancies(spark, base, path).collect()}
    assert len(every) > len(test) and all(every[k] == pytest.approx(p) for k, p in test.items())
    report = json.loads(spark.read.text(f"{out}/metrics").first()[0])
    assert report["test_auc"] >= 0.95 and len(report["cv_accuracy"]) == 2
    assert spark.read.option("header", "true").csv(f"{out}/scored_test_rows").count() == len(test)
    assert spark.read.option("header", "true").csv(f"{out}/roc_points").count() > 1


def test_deep_forests_remember_the_node_of_each_row(spark):
    """Walking down from the root at each of 30 levels takes most of a large forest's time."""
    assert ops.make_classifier("random_forest").getCacheNodeIds()
