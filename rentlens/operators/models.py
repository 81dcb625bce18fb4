"""Arrears classifiers as ``pyspark.ml`` estimators, plus scoring helpers.

Five candidate models share one interface: they read the ``features_vec``
column produced by the feature encoder and the ``label`` column, and their
scored output has the class-1 probability in ``p1``.  Tree ensembles and
logistic regression are Spark's own distributed learners; linear
discriminant analysis and the Gaussian naive Bayes statistics are
aggregations whose small results (class means, a k-by-k covariance) meet on
the driver, after which scoring is a column expression.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = "features_vec"
LABEL = "label"
SEED = 1234

RANKED_MODELS = (
    "histogram_boosting", "gradient_boosting", "random_forest",
    "logistic_regression", "linear_discriminant",
)


def _dot(arr: Column, weights: list[float]) -> Column:
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(arr, w, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)


class _LinearScoreParams(Params):
    weightsJson = Param(Params._dummy(), "weightsJson", "weights", TypeConverters.toString)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)


class LinearScoreModel(Model, _LinearScoreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Scores ``sigmoid(w . x + b)`` as a column expression; used by LDA."""

    @keyword_only
    def __init__(self, *, weightsJson="[]", intercept=0.0):
        super().__init__()
        self._setDefault(weightsJson="[]", intercept=0.0)
        self._set(**self._input_kwargs)

    def weights(self) -> list[float]:
        return json.loads(self.getOrDefault(self.weightsJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        z = _dot(vector_to_array(F.col(FEATURES)), self.weights()) + F.lit(
            self.getOrDefault(self.intercept)
        )
        p = 1.0 / (1.0 + F.exp(-z))
        return dataset.withColumn(
            "probability", array_to_vector(F.array(1.0 - p, p))
        ).withColumn("prediction", (p > 0.5).cast("double"))


class LinearDiscriminant(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Two-class linear discriminant analysis with a pooled covariance.

    Class counts and mean vectors come from one grouped ``Summarizer`` pass;
    the pooled within-class covariance from the correlation and variances of
    the class-centred features (both tree-aggregated by Spark).  The k-by-k
    matrix is pseudo-inverted on the driver, treating singular values below
    1e-10 of the largest as zero, because indicator features are often
    collinear.
    """

    rcond = 1e-10

    def _fit(self, dataset: DataFrame) -> LinearScoreModel:
        stats = (
            dataset.groupBy(LABEL)
            .agg(Summarizer.metrics("mean", "count").summary(F.col(FEATURES)).alias("s"))
            .collect()
        )
        means = {int(r[LABEL]): r["s"]["mean"].toArray() for r in stats}
        counts = {int(r[LABEL]): int(r["s"]["count"]) for r in stats}
        if set(means) != {0, 1}:
            raise ValueError("linear discriminant needs both labels in training rows")
        n = counts[0] + counts[1]
        mean_map = F.create_map(
            F.lit(0), F.array(*[F.lit(float(v)) for v in means[0]]),
            F.lit(1), F.array(*[F.lit(float(v)) for v in means[1]]),
        )
        centred = dataset.select(
            array_to_vector(
                F.zip_with(vector_to_array(F.col(FEATURES)),
                           mean_map[F.col(LABEL).cast("int")], lambda a, b: a - b)
            ).alias("z")
        )
        corr = Correlation.corr(centred, "z").first()[0].toArray()
        var = centred.select(Summarizer.variance(F.col("z")).alias("v")).first()["v"].toArray()
        sd = np.sqrt(np.maximum(var, 0.0))
        cov = np.nan_to_num(corr) * np.outer(sd, sd)
        # the centred data has mean zero, so its sample covariance times
        # (n - 1) is the within-class scatter; pool it over n - 2
        scatter = cov * (n - 1) / (n - 2)
        p = np.linalg.pinv(scatter, rcond=self.rcond)
        m0, m1 = means[0], means[1]
        w = p @ (m1 - m0)
        b = -(m1 @ p @ m1 - m0 @ p @ m0) / 2 + np.log(counts[1] / n) - np.log(counts[0] / n)
        return LinearScoreModel(weightsJson=json.dumps([float(x) for x in w]), intercept=float(b))


class _BayesParams(Params):
    classesJson = Param(Params._dummy(), "classesJson", "prior, means and variances by label",
                        TypeConverters.toString)


class GaussianNaiveBayesModel(Model, _BayesParams, DefaultParamsReadable, DefaultParamsWritable):
    """Scores rows by the sum of log densities, which stay finite where densities vanish."""

    @keyword_only
    def __init__(self, *, classesJson="{}"):
        super().__init__()
        self._setDefault(classesJson="{}")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = json.loads(self.getOrDefault(self.classesJson))

        def log_density(fitted: dict) -> Column:
            mean, twice = (F.array(*[F.lit(v) for v in vs])
                           for vs in (fitted["mean"], [2 * v for v in fitted["variance"]]))
            # A feature without any spread says nothing.
            terms = F.zip_with(F.zip_with(vector_to_array(F.col(FEATURES)), mean, lambda x, m: (x - m) ** 2),
                               twice, lambda d, v: F.when(v > 0, -d / v).otherwise(0.0))
            constant = np.log(fitted["prior"]) - sum(
                0.5 * np.log(2 * np.pi * v) for v in fitted["variance"] if v > 0)
            return F.aggregate(terms, F.lit(float(constant)), lambda s, x: s + x)

        if len(classes) == 1:
            p = F.lit(float(next(iter(classes))))
        else:
            p = 1.0 / (1.0 + F.exp(log_density(classes["0"]) - log_density(classes["1"])))
        return dataset.withColumn("probability", array_to_vector(F.array(1.0 - p, p))).withColumn(
            "prediction", (p > 0.5).cast("double"))


class GaussianNaiveBayes(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Gaussian naive Bayes with one aggregation per label.

    Every variance is raised by 1e-9 of the largest variance of any feature over all
    rows, so a feature that is constant within a label does not divide by zero.
    """

    smoothing = 1e-9

    def _fit(self, dataset: DataFrame) -> GaussianNaiveBayesModel:
        moments = Summarizer.metrics("mean", "variance", "count").summary(F.col(FEATURES)).alias("s")
        spread = lambda s: s["variance"].toArray() * (s["count"] - 1) / s["count"]
        whole = dataset.select(moments).first()["s"]
        more = self.smoothing * float(spread(whole).max(initial=0.0))
        classes = {
            str(int(r[LABEL])): {"prior": r["s"]["count"] / whole["count"], "mean": r["s"]["mean"].toArray().tolist(),
                                 "variance": (spread(r["s"]) + more).tolist()}
            for r in dataset.groupBy(LABEL).agg(moments).collect()}
        return GaussianNaiveBayesModel(classesJson=json.dumps(classes))


class _CParams(Params):
    C = Param(Params._dummy(), "C", "inverse L2 strength per row", TypeConverters.toFloat)


class PenalizedLogisticRegression(Estimator, _CParams, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression minimising C * (sum of log losses) + |w|^2 / 2.

    Spark's objective is the mean log loss plus regParam * |w|^2 / 2, so the
    same optimum needs regParam = 1 / (C * n); features are not standardised
    and the intercept is not penalised.
    """

    @keyword_only
    def __init__(self, *, C=1.0):
        super().__init__()
        self._setDefault(C=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        n = dataset.count()
        lr = LogisticRegression(
            featuresCol=FEATURES, labelCol=LABEL, regParam=1.0 / (self.getOrDefault(self.C) * n),
            elasticNetParam=0.0, standardization=False, fitIntercept=True,
            maxIter=1000, tol=1e-12,
        )
        return lr.fit(dataset)


def make_classifier(name: str, seed: int = SEED, **overrides):
    """The estimator behind a model name, with the project's settings."""
    if name == "histogram_boosting":
        # Boosted trees on features binned into at most 255 bins; Spark grows
        # trees level by level, so 31 leaves become depth 5 (at most 32).
        params = dict(maxIter=100, stepSize=0.1, maxDepth=5, maxBins=255,
                      minInstancesPerNode=20, lossType="logistic", seed=seed)
        params.update(overrides)
        return GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, **params)
    if name == "gradient_boosting":
        params = dict(maxIter=100, stepSize=0.1, maxDepth=3, lossType="logistic", seed=seed)
        params.update(overrides)
        return GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, **params)
    if name == "random_forest":
        # Deep trees: rows remember their node, or each level walks down from the root again.
        params = dict(numTrees=100, featureSubsetStrategy="sqrt", maxDepth=30,
                      bootstrap=True, cacheNodeIds=True, seed=seed)
        params.update(overrides)
        return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, **params)
    if name == "logistic_regression":
        return PenalizedLogisticRegression(C=overrides.get("C", 1.0))
    if name == "linear_discriminant":
        return LinearDiscriminant()
    if name == "gaussian_nb":
        return GaussianNaiveBayes()
    raise ValueError(f"unknown model {name}")


def class_one_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def scored_rows(model, df: DataFrame, keep=("tenancy_ref", "label")) -> DataFrame:
    """Apply a fitted model: key columns, class-1 probability and prediction."""
    out = model.transform(df)
    p = class_one_probability()
    return out.select(*keep, p.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def gaussian_nb_statistics(train: DataFrame, names: list[str]) -> DataFrame:
    """Class priors and per-class feature means and population variances."""
    per = (
        train.groupBy(LABEL)
        .agg(
            F.count(F.lit(1)).alias("n"),
            Summarizer.metrics("mean", "variance").summary(F.col(FEATURES)).alias("s"),
        )
        .select(
            F.col(LABEL).cast("int").alias("label"), "n",
            vector_to_array(F.col("s.mean")).alias("mean"),
            vector_to_array(F.col("s.variance")).alias("var"),
        )
    )
    total = F.sum("n").over(Window.partitionBy())
    names_arr = F.array(*[F.lit(n) for n in names])
    return per.select(
        "label",
        (F.col("n") / total).alias("prior"),
        F.arrays_zip(names_arr.alias("feature"), F.col("mean").alias("mean"),
                     F.col("var").alias("var")).alias("z"),
        "n",
    ).select(
        "label", "prior", F.inline("z"), "n"
    ).select(
        "label", "feature", "prior", "mean",
        F.when(F.col("n") > 1, F.col("var") * (F.col("n") - 1) / F.col("n"))
        .otherwise(F.lit(0.0)).alias("variance"),
    )
