"""The arrears forecast uses only what was known at its cutoff."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rentlens.operators import forecast as ops
from rentlens.plans import forecast as plans
from rentlens.plans.ledger import ledger
from rentlens.plans.modelling import MODEL_TABLES
from rentlens.sources import load_tables
from tests.conftest import data_dir

D = dt.date
POSTINGS = "entry_id long, tenancy_ref long, account_number long, tenancy_type string, period_start date, " \
           "arrears_amount double, posted_at timestamp_ntz"


def posting(entry: int, period: D, amount: float | None, posted: D) -> tuple:
    return entry, 7, 1, "monthly", period, amount, dt.datetime(posted.year, posted.month, posted.day, 9)


def test_status_as_known_on_each_date(spark):
    """A balance corrected in March counts from April on; postings made up for the test."""
    rows = [posting(1, D(2018, 1, 1), 50.0, D(2018, 1, 2)), posting(2, D(2018, 1, 1), -5.0, D(2018, 3, 9)),
            posting(3, D(2018, 2, 1), 20.0, D(2018, 2, 2)), posting(4, D(2018, 3, 1), None, D(2018, 3, 2)),
            posting(5, D(2018, 4, 1), 10.0, D(2018, 3, 30)), posting(1, D(2018, 1, 1), 50.0, D(2018, 1, 2))]
    got = ops.known_monthly_status(spark.createDataFrame(rows, POSTINGS), [D(2018, 3, 1), D(2018, 4, 1)])
    assert sorted((r.cutoff, r.month, r.last_balance, r.in_arrears, r.periods) for r in got.collect()) == [
        (D(2018, 3, 1), D(2018, 1, 1), 50.0, 1, 1), (D(2018, 3, 1), D(2018, 2, 1), 20.0, 1, 1),
        (D(2018, 4, 1), D(2018, 1, 1), -5.0, 0, 1), (D(2018, 4, 1), D(2018, 2, 1), 20.0, 1, 1)]


def test_more_cutoffs_make_no_wider_rows(spark):
    """Postings are sorted and shuffled once, however many cutoffs ask for them."""
    def sorted_columns(months: int) -> int:
        status = ops.known_monthly_status(
            spark.createDataFrame([], POSTINGS), [ops.add_months(D(2018, 1, 1), m) for m in range(months)])
        return status._jdf.queryExecution().optimizedPlan().toString().count("max(")
    assert sorted_columns(12) == sorted_columns(2)


def test_rows_that_start_later_are_unknown(spark):
    spells = spark.createDataFrame(
        [(1, None, None), (2, D(2018, 1, 1), D(2020, 1, 1)), (3, D(2019, 1, 1), None), (4, None, D(2019, 2, 1))],
        "person_ref long, hop_start_date date, tcy_act_start_date date")
    known = ops.started_before({"tenant_spells": spells, "parties": spells}, D(2019, 1, 1))
    assert {r.person_ref for r in known["tenant_spells"].collect()} == {1, 2}
    assert known["parties"].count() == 4


def test_priority_breaks_ties_by_key(spark):
    rows = [(5, 0.5), (3, 0.5), (9, 0.9), (1, 0.1), (4, 0.5)]
    got = ops.with_priority(spark.createDataFrame(rows, "tenancy_ref long, probability double"))
    assert {r.tenancy_ref: r.priority for r in got.collect()} == {9: 1, 3: 2, 4: 3, 5: 4, 1: 5}


def test_later_postings_never_change_a_probability(spark, scratch_dir):
    """Postings made on or after the cutoff are turned around, also those of earlier periods."""
    base, cutoff = data_dir("sf0.01"), plans.CUTOFF
    for name in os.listdir(base):
        if name != "rent_ledger.parquet":
            os.symlink(os.path.join(base, name), os.path.join(scratch_dir, name))
    postings = spark.read.parquet(f"{base}/rent_ledger.parquet")
    late = (F.col("posted_at") >= F.lit(cutoff).cast("timestamp_ntz")) | (F.col("period_start") >= F.lit(cutoff))
    turned = F.when(F.col("arrears_amount") > 0, -1.0).when(F.col("arrears_amount") <= 0, 1.0)
    postings.withColumn("arrears_amount", F.when(late, turned).otherwise(F.col("arrears_amount"))).repartition(3).write.parquet(f"{scratch_dir}/rent_ledger.parquet")
    out = f"{scratch_dir}/out"
    before = {r.tenancy_ref: r for r in plans.arrears_forecast(spark, base, output_path=out).collect()}
    after = {r.tenancy_ref: r for r in plans.arrears_forecast(spark, scratch_dir).collect()}
    assert before.keys() == after.keys()
    assert all(after[k].probability == pytest.approx(r.probability, abs=1e-6) for k, r in before.items())
    assert sum(after[k].label != r.label for k, r in before.items()) > len(before) / 2
    assert {r.priority for r in before.values()} == set(range(1, len(before) + 1))
    ranked = spark.read.option("header", "true").csv(f"{out}/ranked")
    assert ranked.count() == len(before) and os.listdir(f"{out}/model") == [str(cutoff)]
    assert json.loads(spark.read.text(f"{out}/metrics").first()[0])["auc"] > 0.5


def test_each_cutoff_is_computed_alone(spark):
    """No single plan joins the tables of all cutoffs, as each join may hold a broadcast table."""
    base, cutoffs = data_dir("sf0.01"), [D(2018, 7, 1), D(2019, 1, 1)]
    status = ops.known_monthly_status(ledger(spark, base), cutoffs)
    features = plans.known_features(load_tables(spark, base, MODEL_TABLES), status, cutoffs)
    assert "Join" not in features._jdf.queryExecution().optimizedPlan().toString()
    assert {r.cutoff for r in features.select("cutoff").distinct().collect()} == set(cutoffs)


def test_backtest_and_groups_agree(spark):
    """One cutoff with a past to learn from, and one before the ledger begins."""
    board = {r.cutoff: r for r in plans.forecast_backtest(
        spark, data_dir("sf0.01"), [D(2019, 1, 1), D(2005, 1, 1)]).collect()}
    assert board[D(2005, 1, 1)][1:] == (0, 0, 0, 0, None, None, None)
    row = board[D(2019, 1, 1)]
    assert row.tenancies >= row.labelled > row.in_arrears > row.new_arrears > 0
    groups = plans.forecast_errors_by_group(spark, data_dir("sf0.01")).collect()
    for trait in plans.TRAITS:
        own = [g for g in groups if g.trait == trait]
        assert sum(g.tenancies for g in own) == row.labelled and sum(g.in_arrears for g in own) == row.in_arrears
