"""Model plans: fit, save, score, compare, validate and tune arrears models.

All fits read one prepared split that is materialised once (checkpointed to
the cluster's checkpoint folder when one is set, otherwise cached), so the
ledger and table joins behind it run once however many models are fitted.
"""

from __future__ import annotations

import json
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import metrics as M
from rentlens.operators import models as ops
from rentlens.operators import selection as sel
from rentlens.operators.features import FeatureEncoderModel
from rentlens.plans import modelling as modelling_plans
from rentlens.session import materialize, work_root
from rentlens.sources import write_csv

log = logging.getLogger(__name__)
CHOSEN_MODEL = "histogram_boosting"
LEAKING_FEATURE = "current_arrears_length"
FOLDS = 10


def model_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a saved model under the shared checkpoint folder."""
    return f"{work_root(spark)}/rentlens-models/{name}-{uuid.uuid4().hex}"


def validate_model_input(df: DataFrame, key: str = "tenancy_ref", label: str = "label") -> None:
    """Refuse a training table with a null or non-binary label or repeated keys."""
    c = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.count_if(F.col(label).isNull()).alias("null_labels"),
        F.count_if(~F.col(label).isin(0, 1)).alias("bad_labels"),
    ).first()
    if c["null_labels"]:
        raise ValueError(f"{c['null_labels']} training rows have no label")
    if c["bad_labels"]:
        raise ValueError(f"{c['bad_labels']} training rows have a label other than 0 or 1")
    if c["keys"] != c["rows"]:
        raise ValueError("the training table repeats keys")


def prepared_split(spark: SparkSession, base_dir: str, exclude=()):
    """(materialised prepared rows, fitted encoder) for the modelling table."""
    prepared, encoder = modelling_plans.encode_model_table(
        modelling_plans.modelling_table(spark, base_dir), exclude=exclude
    )
    return materialize(prepared.drop("features")), encoder


def train_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(~F.col("is_test"))


def test_rows(prepared: DataFrame) -> DataFrame:
    return prepared.where(F.col("is_test"))


def fit_and_score(spark: SparkSession, base_dir: str, algorithm: str,
                  model_path: str | None = None) -> DataFrame:
    """Fit one model on training rows, optionally save it with its encoder,
    and score the test rows."""
    prepared, encoder = prepared_split(spark, base_dir)
    train = train_rows(prepared)
    validate_model_input(train)
    model = ops.make_classifier(algorithm).fit(train)
    if model_path:
        PipelineModel(stages=[encoder, model]).write().overwrite().save(model_path)
    return ops.scored_rows(model, test_rows(prepared)).select(
        "tenancy_ref", F.col("label").cast("int").alias("label"), "prediction", "probability"
    )


def fit_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-3 boosted trees (100 rounds, rate 0.1); test rows scored."""
    return fit_and_score(spark, base_dir, "gradient_boosting",
                         model_dir(spark, "gradient_boosting"))


def fit_histogram_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram-binned boosted trees (the chosen model); test rows scored."""
    return fit_and_score(spark, base_dir, "histogram_boosting",
                         model_dir(spark, "histogram_boosting"))


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 100-tree random forest; test rows scored."""
    return fit_and_score(spark, base_dir, "random_forest", model_dir(spark, "random_forest"))


def fit_linear_discriminant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear discriminant analysis with a pooled covariance; test rows scored."""
    return fit_and_score(spark, base_dir, "linear_discriminant", None)


def fit_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1): one row per feature weight plus the intercept.

    The model is saved with its encoder, and the test rows are scored (the
    scored rows are written beside the model when a folder is available).
    """
    prepared, encoder = prepared_split(spark, base_dir)
    train = train_rows(prepared)
    validate_model_input(train)
    model = ops.make_classifier("logistic_regression").fit(train)
    path = model_dir(spark, "logistic_regression")
    if path:
        PipelineModel(stages=[encoder, model]).write().overwrite().save(path)
        write_csv(ops.scored_rows(model, test_rows(prepared)), f"{path}-scored")
    names = encoder.feature_names()
    weights = [float(w) for w in model.coefficients.toArray()]
    rows = list(zip(names, weights)) + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, weight double")


def gaussian_nb_statistics(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Class priors and per-class feature means and variances on training rows.

    The test rows are scored with them and written to ``output_path``, by default a fresh
    folder beside the saved models.
    """
    prepared, encoder = prepared_split(spark, base_dir)
    train = train_rows(prepared)
    scored = ops.scored_rows(ops.make_classifier("gaussian_nb").fit(train), test_rows(prepared))
    write_csv(scored, output_path or f"{model_dir(spark, 'gaussian_nb')}-scored")
    return ops.gaussian_nb_statistics(train, encoder.feature_names())


def gaussian_nb_scores(spark: SparkSession, base_dir: str, output_path: str | None = None,
                       folds: int = FOLDS) -> DataFrame:
    """Test rows scored by Gaussian naive Bayes.

    Cross-validated accuracy, ROC points, AUC and the figures of each class go to
    ``output_path``, by default a fresh folder beside the saved models.
    """
    return train_arrears_model(spark, base_dir, "gaussian_nb", None,
                               output_path or f"{model_dir(spark, 'gaussian_nb')}-report", folds)


def scored_by_all(models: dict, test: DataFrame) -> DataFrame:
    """The test rows as scored by each of several fitted models, in one table."""
    return reduce(DataFrame.unionByName, [
        ops.scored_rows(model, test).withColumn("model", F.lit(name)) for name, model in models.items()])


def compare_models(spark: SparkSession, base_dir: str, output_path: str | None = None,
                   parallelism: int = 5) -> DataFrame:
    """Fit the five candidate models on one cached split and rank them by test AUC.

    The leaderboard is written to ``output_path``, by default a fresh folder beside the
    saved models.
    """
    prepared, _ = prepared_split(spark, base_dir)
    train = train_rows(prepared)
    validate_model_input(train)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = pool.map(lambda name: ops.make_classifier(name).fit(train), ops.RANKED_MODELS)
        models = dict(zip(ops.RANKED_MODELS, fitted))
    ranked = materialize(M.model_leaderboard(scored_by_all(models, test_rows(prepared))))
    write_csv(ranked, output_path or model_dir(spark, "leaderboard"))
    return ranked


def leakage_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test metrics of the chosen model with and without the leaking predictor."""
    prepared, encoder = prepared_split(spark, base_dir)
    validate_model_input(train_rows(prepared))
    others = [i for i, n in enumerate(encoder.feature_names()) if n != LEAKING_FEATURE]
    fewer = VectorSlicer(inputCol="features_vec", outputCol="fewer", indices=others).transform(prepared)
    fewer = fewer.drop("features_vec").withColumnRenamed("fewer", "features_vec")
    scored = [
        ops.scored_rows(ops.make_classifier(CHOSEN_MODEL).fit(train_rows(table)), test_rows(table))
        .withColumn("variant", F.lit(variant))
        for variant, table in (("all", prepared), (f"without_{LEAKING_FEATURE}", fewer))]
    return M.group_metrics(scored[0].union(scored[1]), "variant").select(
        "variant", "accuracy", "weighted_f1", "auc").orderBy("variant")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the chosen boosted model ranked by importance."""
    from pyspark.sql import Window

    prepared, encoder = prepared_split(spark, base_dir)
    model = ops.make_classifier(CHOSEN_MODEL).fit(train_rows(prepared))
    imp = model.featureImportances.toArray()
    rows = [(n, float(imp[i])) for i, n in enumerate(encoder.feature_names())]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int")
    )


def cross_validation_accuracy(spark: SparkSession, base_dir: str,
                              algorithm: str = CHOSEN_MODEL, k: int = FOLDS) -> DataFrame:
    """Accuracy of each of k folds over the training rows."""
    prepared, _ = prepared_split(spark, base_dir)
    results = sel.cross_validate(train_rows(prepared), lambda: ops.make_classifier(algorithm), k)
    return spark.createDataFrame(
        [(r["fold"], r["rows"], r["accuracy"]) for r in results],
        "fold int, rows bigint, accuracy double",
    )


def cross_validation_auc_summary(spark: SparkSession, base_dir: str, k: int = FOLDS) -> DataFrame:
    """Mean and population spread of k-fold AUC for each ranked model."""
    prepared, _ = prepared_split(spark, base_dir)
    train = train_rows(prepared)
    rows = []
    for name in ops.RANKED_MODELS:
        res = sel.cross_validate(train, lambda n=name: ops.make_classifier(n), k, parallelism=8)
        m, s = sel.mean_std([r["auc"] for r in res])
        rows.append((name, m, s))
    return spark.createDataFrame(rows, "model string, mean_auc double, std_auc double")


def hyperparameter_search(spark: SparkSession, base_dir: str, k: int = FOLDS,
                          report_path: str | None = None) -> DataFrame:
    """Cross-validated macro precision and recall of the tuning candidates.

    For each metric's best candidate a test-row report (precision, recall,
    F1 per class) is written below ``report_path``, by default a fresh folder beside
    the saved models.
    """
    report_path = report_path or model_dir(spark, "tuning")
    prepared, _ = prepared_split(spark, base_dir)
    train, test = train_rows(prepared), test_rows(prepared)
    rows = sel.grid_search(train, CHOSEN_MODEL, sel.TUNING_GRIDS, k)
    candidates = {sel.candidate_name(p): p for g in sel.TUNING_GRIDS for p in g}
    for r in rows:
        if r["best"]:
            model = ops.make_classifier(CHOSEN_MODEL, **candidates[r["candidate"]]).fit(train)
            report = M.classification_report(ops.scored_rows(model, test))
            write_csv(report, f"{report_path}/{r['metric']}-{r['candidate']}")
    return spark.createDataFrame(
        [(r["metric"], r["candidate"], r["mean_score"], r["std_score"], r["best"]) for r in rows],
        "metric string, candidate string, mean_score double, std_score double, best boolean",
    )


def fit_stacking(spark: SparkSession, base_dir: str, out_of_fold: bool = False) -> DataFrame:
    """Stack the three tree models under a logistic-regression meta model."""
    prepared, encoder = prepared_split(spark, base_dir)
    models, meta = sel.fit_stacking(train_rows(prepared), out_of_fold=out_of_fold)
    path = model_dir(spark, "stacking")
    if path:
        save_stacking(path, encoder, models, meta)
    return sel.stack_scores(models, meta, test_rows(prepared)).select(
        "tenancy_ref", *[f"p_{b}" for b in sel.STACK_BASES], "probability", "prediction"
    )


def save_stacking(path: str, encoder, models: dict, meta) -> None:
    """Save the encoder, every base model and the meta model under one folder."""
    encoder.write().overwrite().save(f"{path}/encoder")
    for name, m in models.items():
        m.write().overwrite().save(f"{path}/base/{name}")
    meta.write().overwrite().save(f"{path}/meta")


def load_stacking(path: str):
    """(encoder, base models, meta model) saved by :func:`save_stacking`."""
    from pyspark.ml.classification import (
        GBTClassificationModel, LogisticRegressionModel, RandomForestClassificationModel,
    )

    loaders = {"histogram_boosting": GBTClassificationModel,
               "gradient_boosting": GBTClassificationModel,
               "random_forest": RandomForestClassificationModel}
    encoder = FeatureEncoderModel.load(f"{path}/encoder")
    models = {n: loaders[n].load(f"{path}/base/{n}") for n in sel.STACK_BASES}
    return encoder, models, LogisticRegressionModel.load(f"{path}/meta")


def write_report(scored: DataFrame, train: DataFrame, algorithm: str, folds: int, output_path: str) -> dict:
    """Write scored test rows, ROC points, class figures and metrics below ``output_path``.

    The metrics are the cross-validated accuracy on ``train``, test accuracy and test AUC.
    """
    scored = materialize(scored)
    write_csv(scored, f"{output_path}/scored_test_rows")
    write_csv(M.roc_curve(scored, "label", "probability"), f"{output_path}/roc_points")
    write_csv(M.classification_report(scored), f"{output_path}/classes")
    accuracy = [r["accuracy"] for r in sel.cross_validate(train, lambda: ops.make_classifier(algorithm), folds)]
    report = {
        "algorithm": algorithm,
        "cv_accuracy": accuracy,
        "cv_mean_accuracy": sel.mean_std(accuracy)[0],
        "test_accuracy": M.accuracy(scored).first()["accuracy"],
        "test_auc": M.roc_auc(scored, "label", "probability").first()["auc"],
    }
    scored.sparkSession.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode(
        "overwrite").text(f"{output_path}/metrics")
    return report


def train_arrears_model(spark: SparkSession, base_dir: str, algorithm: str = CHOSEN_MODEL,
                        model_path: str | None = None, output_path: str | None = None,
                        folds: int = FOLDS) -> DataFrame:
    """Fit the chosen model, save it with its category levels, and score the test rows.

    ``model_path`` is where :func:`score_tenancies` finds the model again.  With
    ``output_path`` the scored rows, ROC points and cross-validated metrics are written
    there too, which takes ``folds`` more fits.
    """
    prepared, encoder = prepared_split(spark, base_dir)
    train = train_rows(prepared)
    validate_model_input(train)
    model = ops.make_classifier(algorithm).fit(train)
    path = model_path or model_dir(spark, algorithm)
    PipelineModel(stages=[encoder, model]).write().overwrite().save(path)
    log.info("saved the %s model to %s", algorithm, path)
    scored = ops.scored_rows(model, test_rows(prepared)).select(
        "tenancy_ref", F.col("label").cast("int").alias("label"), "prediction", "probability")
    if output_path:
        write_report(scored, train, algorithm, folds, output_path)
    return scored


def score_tenancies(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every modelled tenancy with a saved model.

    Without ``model_path`` the chosen model is trained and saved first (under
    the shared checkpoint folder), then loaded back for scoring.
    """
    from rentlens.plans import jobs

    if model_path is None:
        model_path = model_dir(spark, CHOSEN_MODEL)
        train_arrears_model(spark, base_dir, model_path=model_path)
    return jobs.score_table(PipelineModel.load(model_path),
                            modelling_plans.modelling_table(spark, base_dir))
