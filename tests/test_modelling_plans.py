"""Modelling table, split and encoding."""

import pytest
from pyspark.sql import functions as F

from rentlens.operators import features as feat
from rentlens.operators.modelling import MODELLING_COLUMNS, hash_fraction
from rentlens.plans import modelling as plans
from tests.conftest import DATASETS, assert_matches_sql, data_dir

CASES = [
    (plans.modelling_table, plans.MODELLING_TABLE_SQL),
    (plans.train_test_assignment, plans.TRAIN_TEST_ASSIGNMENT_SQL),
    (plans.one_hot_levels, plans.ONE_HOT_LEVELS_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, dataset, plan, sql):
    base = data_dir(dataset)
    assert_matches_sql(plan(spark, base), sql, base)


def test_hash_of_known_key(spark):
    u = spark.range(1).select(hash_fraction(F.lit(1), "1234").alias("u")).first()["u"]
    assert u == pytest.approx(4082465202 / 2**32)


def test_modelling_table_columns(spark):
    df = plans.modelling_table(spark, data_dir("sf0.001"))
    assert tuple(df.columns) == MODELLING_COLUMNS
    assert len(df.columns) == 26


def test_prepared_features_follow_training_levels(spark):
    base = data_dir("sf0.01")
    table = plans.modelling_table(spark, base)
    prepared, encoder = plans.encode_model_table(table)
    rows = prepared.collect()
    assert len(rows) == table.count()
    names = encoder.feature_names()
    assert all(set(r["features"]) == set(names) for r in rows)
    assert all(all(v in (0.0, 1.0) for k, v in r["features"].items()
                   if k not in encoder.getOrDefault(encoder.numericCols)) for r in rows)
    # levels come from training rows only
    levels = {c: set(v) for c, v in encoder.levels().items()}
    train = feat.recode_model_table(table).join(
        prepared.where(~F.col("is_test")).select("tenancy_ref"), "tenancy_ref")
    for col in levels:
        seen = {r[0] for r in train.select(col).distinct().collect()}
        assert levels[col] == seen


def test_unseen_level_scores_as_zeros(spark):
    base = data_dir("sf0.001")
    table = plans.modelling_table(spark, base)
    _, encoder = plans.encode_model_table(table)
    # made-up tenure code for the test
    odd = feat.recode_model_table(table.limit(1)).withColumn("tenure", F.lit("NEWCODE"))
    row = encoder.transform(odd).first()
    assert all(v == 0.0 for k, v in row["features"].items() if k.startswith("tenure_"))
