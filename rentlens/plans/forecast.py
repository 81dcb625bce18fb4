"""Forecast which tenancies will be in arrears, and how far the forecast can be trusted.

A model that sees a tenancy's latest arrears when it predicts that same month only
repeats them.  The forecast looks ahead instead: its features are those known at a
cutoff, its label the arrears some months later.  It learns from earlier cutoffs whose
outcome was already on record.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import forecast as ops
from rentlens.operators import ledger as L
from rentlens.operators.features import FeatureEncoder, numeric_columns, recode_model_table, text_columns
from rentlens.operators.metrics import group_metrics
from rentlens.operators.modelling import main_tenant, modelling_table
from rentlens.operators.models import class_one_probability, make_classifier
from rentlens.plans.ledger import ledger
from rentlens.plans.modelling import MODEL_TABLES
from rentlens.plans.models import model_dir
from rentlens.session import materialize
from rentlens.sources import load_tables, write_csv

log = logging.getLogger(__name__)

CUTOFF, HORIZON = dt.date(2019, 1, 1), 3
#: Earlier cutoffs to learn from, and the months between them.
EARLIER, SPACING = 4, 3
BACKTEST = tuple(dt.date(2018 + q // 4, 1 + 3 * (q % 4), 1) for q in range(7))
TRAITS = ("disabled", "oap", "gender", "ethnic_origin", "nationality", "language", "marital_status",
          "sexual_orientation")
KEYS = ("cutoff", "tenancy_ref")


def known_features(tables: dict[str, DataFrame], status: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Predictors of every tenancy with a status in the month before each cutoff.

    Each cutoff is computed on its own, two at a time, so that the driver never holds the
    broadcast tables of all of them at once.
    """
    current = status.where(F.col("month") == F.add_months("cutoff", -1)).select(*KEYS)
    summaries = materialize(L.tenancy_arrears_summary(status, keys=KEYS).join(current, list(KEYS)))

    def at(cutoff: dt.date) -> DataFrame:
        summary, known = summaries.where(F.col("cutoff") == F.lit(cutoff)), ops.started_before(tables, cutoff)
        # Tenancies with postings but no tenancy row yet are forecast too.
        known["tenancies"] = summary.select("tenancy_ref").join(known["tenancies"], "tenancy_ref", "left")
        table = modelling_table(known, summary).withColumnRenamed("last_arrears_status", "last_known_status")
        return materialize(recode_model_table(table, ["current_tenancy"])).withColumn("cutoff", F.lit(cutoff))

    with ThreadPoolExecutor(max_workers=2) as pool:
        return reduce(DataFrame.unionByName, pool.map(at, cutoffs))


def forecasts(spark: SparkSession, base_dir: str, cutoffs: Sequence[dt.date], horizon: int = HORIZON,
              algorithm: str = "logistic_regression", model_path: str | None = None) -> DataFrame:
    """(cutoff, tenancy_ref, last_known_status, label, probability) at each cutoff.

    A model is fitted anew for each cutoff, on features of earlier cutoffs and labels
    that had been posted by then, and saved with its category levels below
    ``model_path``.  Where nothing could be learned yet, the last known status stands in
    for the probability.
    """
    if horizon < 0 or any(c.day != 1 for c in cutoffs):
        raise ValueError("cutoffs are first days of a month, and the horizon is not negative")
    earlier = {c: [ops.add_months(c, -horizon - 1 - SPACING * i) for i in range(EARLIER)] for c in cutoffs}
    every = sorted({*cutoffs, *(e for some in earlier.values() for e in some)})
    status = materialize(ops.known_monthly_status(ledger(spark, base_dir), every))
    features = known_features(load_tables(spark, base_dir, MODEL_TABLES), status, every)
    outcome = lambda df, name: df.select(
        "tenancy_ref", F.add_months("month", -horizon).alias("cutoff"), F.col("in_arrears").alias(name))
    path = model_path or model_dir(spark, "forecast")
    skip = (*KEYS, "label")

    def score(cutoff: dt.date) -> DataFrame:
        posted = outcome(status.where(F.col("cutoff") == F.lit(cutoff)), "label")
        train = materialize(features.where(F.col("cutoff").isin(earlier[cutoff])).join(posted, list(KEYS)))
        rows = features.where(F.col("cutoff") == F.lit(cutoff))
        if train.isEmpty():
            return rows.select(*KEYS, "last_known_status", F.col("last_known_status").alias("probability"))
        encoder = FeatureEncoder(textCols=text_columns(train, skip), numericCols=numeric_columns(train, skip))
        model = Pipeline(stages=[encoder, make_classifier(algorithm)]).fit(train)
        model.write().overwrite().save(f"{path}/{cutoff}")
        return model.transform(rows).select(*KEYS, "last_known_status", class_one_probability().alias("probability"))

    with ThreadPoolExecutor(max_workers=4) as pool:
        scored = reduce(DataFrame.union, pool.map(score, cutoffs))
    months = [ops.add_months(c, horizon) for c in cutoffs]
    later = ledger(spark, base_dir).where(F.trunc("period_start", "month").isin(months)).where(
        F.col("period_start").between(F.lit(min(months)), F.lit(ops.add_months(max(months), 1))))
    labels = outcome(L.monthly_arrears_status(L.effective_ledger(later)), "label")
    return scored.join(labels, list(KEYS), "left").select(
        *KEYS, F.col("last_known_status").cast("int").alias("last_known_status"), "label", "probability")


def arrears_forecast(spark: SparkSession, base_dir: str, cutoff: dt.date = CUTOFF, horizon: int = HORIZON,
                     output_path: str | None = None) -> DataFrame:
    """Tenancies ranked by the chance of arrears ``horizon`` months after ``cutoff``.

    Below ``output_path``, by default a fresh folder beside the saved models, are the
    fitted model, the ranked tenancies as CSV and the AUC over those whose outcome is known.
    """
    path = output_path or model_dir(spark, "forecast")
    found = forecasts(spark, base_dir, [cutoff], horizon, model_path=f"{path}/model")
    ranked = materialize(ops.with_priority(found).select(
        "tenancy_ref", "last_known_status", "label", "probability", "priority"))
    write_csv(ranked, f"{path}/ranked")
    board = group_metrics(ranked.withColumns({
        "prediction": (F.col("probability") > 0.5).cast("int"), "cutoff": F.lit(str(cutoff))}), "cutoff").first()
    report = json.dumps({"cutoff": str(cutoff), "horizon": horizon, "auc": board and board["auc"]})
    spark.createDataFrame([(report,)], "report string").coalesce(1).write.text(f"{path}/metrics")
    log.info("forecast written to %s: %s", path, report)
    return ranked


def forecast_backtest(spark: SparkSession, base_dir: str, cutoffs: Sequence[dt.date] = BACKTEST,
                      horizon: int = HORIZON) -> DataFrame:
    """How well the forecast would have done at past cutoffs.

    Beside the AUC of all tenancies stand that of the last known status alone and that
    among tenancies not yet in arrears, where a forecast is worth most.
    """
    found = materialize(forecasts(spark, base_dir, cutoffs, horizon))

    def auc(rows: DataFrame, score: str, name: str) -> DataFrame:
        rows = rows.withColumn("prediction", (F.col(score) > 0.5).cast("int"))
        return group_metrics(rows, "cutoff", score=score).select("cutoff", F.col("auc").alias(name))

    counts = found.groupBy("cutoff").agg(
        F.count("*").alias("tenancies"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("in_arrears"),
        F.count_if((F.col("label") == 1) & (F.col("last_known_status") == 0)).alias("new_arrears"))
    return (
        spark.createDataFrame([(c,) for c in cutoffs], "cutoff date").join(counts, "cutoff", "left")
        .fillna(0)
        .join(auc(found, "probability", "auc"), "cutoff", "left")
        .join(auc(found, "last_known_status", "baseline_auc"), "cutoff", "left")
        .join(auc(found.where("last_known_status = 0"), "probability", "new_arrears_auc"), "cutoff", "left"))


def forecast_errors_by_group(spark: SparkSession, base_dir: str, cutoff: dt.date = CUTOFF,
                             horizon: int = HORIZON) -> DataFrame:
    """Missed arrears and false alarms of the forecast for each value of each personal trait."""
    found = forecasts(spark, base_dir, [cutoff], horizon).where("label is not null")
    tables = load_tables(spark, base_dir, MODEL_TABLES)
    traits = main_tenant(tables["tenant_spells"], tables["parties"], tables["household_persons"]).join(
        tables["tenancies"], "tenancy_ref", "left_semi").select("tenancy_ref", *TRAITS)
    pairs = F.inline(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS]))
    late, alarm = F.col("label") == 1, F.col("probability") > 0.5
    return (
        found.join(traits, "tenancy_ref", "left").select("label", "probability", pairs)
        .groupBy("trait", "value").agg(
            F.count("*").alias("tenancies"), F.count_if(late).alias("in_arrears"),
            F.avg("label").alias("arrears_rate"), F.avg("probability").alias("mean_probability"),
            F.count_if(late & ~alarm).alias("missed"), F.count_if(~late & alarm).alias("false_alarms")))
