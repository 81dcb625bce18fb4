"""Command-line jobs: train an arrears model, or score tenancies with one.

    spark-submit -m rentlens.plans.jobs train   INPUT OUTPUT MODEL_PATH [--algorithm NAME]
    spark-submit -m rentlens.plans.jobs predict INPUT OUTPUT MODEL_PATH

INPUT is the modelling table as CSV with a header (see
``rentlens.plans.modelling.write_modelling_table``).  ``train`` fits on the
rows whose hashed split is training, saves the model with its category
levels, writes the scored test rows, the test ROC points and a metrics file
(10-fold cross-validated accuracy on training rows and test AUC).
``predict`` loads a saved model and writes a score for every row, labelled
or not, keyed by tenancy_ref.
"""

from __future__ import annotations

import argparse
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators import models as ops
from rentlens.operators.features import FeatureEncoder, numeric_columns, recode_model_table, text_columns
from rentlens.operators.modelling import MODELLING_COLUMNS, hash_fraction
from rentlens.plans.models import write_report
from rentlens.session import build_session
from rentlens.sources import read_csv, write_csv

_INT = {"has_garden", "had_hb", "last_arrears_status"}
_DOUBLE = {"n_beds", "total_months", "percentage_in_arrears", "max_consec_months",
           "longterm_arrears_num", "current_arrears_length"}

MODELLING_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c == "tenancy_ref" else T.IntegerType() if c in _INT
                  else T.DoubleType() if c in _DOUBLE else T.StringType())
    for c in MODELLING_COLUMNS
])


def read_modelling_csv(spark: SparkSession, path: str) -> DataFrame:
    """The modelling table with its declared types; the label may be missing."""
    return read_csv(spark, path, MODELLING_SCHEMA)


def score_table(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Score every row of a modelling table; the label is neither needed nor used."""
    recoded = recode_model_table(table.drop("last_arrears_status"))
    out = model.transform(recoded)
    p = ops.class_one_probability()
    return out.select(
        "tenancy_ref",
        (p > 0.5).cast("int").alias("prediction"),
        p.alias("probability"),
    )


def train(spark: SparkSession, input_path: str, output_path: str, model_path: str,
          algorithm: str = "histogram_boosting", seed: int = 1234, folds: int = 10) -> dict:
    table = read_modelling_csv(spark, input_path)
    recoded = recode_model_table(table).withColumn(
        "is_test", hash_fraction(F.col("tenancy_ref"), str(seed)) < 0.3
    ).withColumnRenamed("last_arrears_status", "label")
    skip = ("tenancy_ref", "label", "is_test")
    encoder = FeatureEncoder(textCols=text_columns(recoded, skip),
                             numericCols=numeric_columns(recoded, skip))
    train_df = recoded.where(~F.col("is_test")).cache()
    if train_df.where(F.col("label").isNull()).limit(1).count():
        raise ValueError("training rows must all have a label")
    model = Pipeline(stages=[encoder, ops.make_classifier(algorithm)]).fit(train_df)
    model.write().overwrite().save(model_path)
    scored = ops.scored_rows(model, recoded.where(F.col("is_test")))
    scored = scored.select("tenancy_ref", F.col("label").cast("int").alias("label"), "prediction", "probability")
    report = write_report(scored, model.stages[0].transform(train_df), algorithm, folds, output_path)
    train_df.unpersist()
    return report


def predict(spark: SparkSession, input_path: str, output_path: str, model_path: str) -> None:
    scored = score_table(PipelineModel.load(model_path), read_modelling_csv(spark, input_path))
    write_csv(scored, output_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentlens.plans.jobs")
    parser.add_argument("mode", choices=["train", "predict"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("model_path")
    parser.add_argument("--algorithm", default="histogram_boosting",
                        choices=["histogram_boosting", "gradient_boosting"])
    args = parser.parse_args(argv)
    spark = build_session("rentlens-arrears-model")
    if args.mode == "train":
        print(json.dumps(train(spark, args.input, args.output, args.model_path, args.algorithm)))
    else:
        predict(spark, args.input, args.output, args.model_path)


if __name__ == "__main__":
    main()
