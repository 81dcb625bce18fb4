"""Onset and length of arrears and earlier tenancies against their reference SQL."""

import pytest

from rentlens.plans import history as plans
from rentlens.plans import ledger as ledger_plans
from tests.conftest import DATASETS, assert_matches_sql, data_dir

CASES = [
    (plans.arrears_duration_curve, plans.ARREARS_DURATION_CURVE_SQL),
    (plans.arrears_onset_by_household, plans.ARREARS_ONSET_BY_HOUSEHOLD_SQL),
    (plans.earlier_tenancy_arrears, plans.EARLIER_TENANCY_ARREARS_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, dataset, plan, sql):
    assert_matches_sql(plan(spark, data_dir(dataset)), sql, data_dir(dataset))


def test_streaks_with_unknown_end(spark, monkeypatch):
    """Streaks of 1 (end known), 2 (not known) and 3 months (known), made up for the test."""
    flags = {1: {1: 1, 2: 0}, 2: {1: 1, 2: 1}, 3: {1: 1, 2: 1, 3: 1, 4: 0}}
    rows = [(t, f"2018-{m:02}-01", "weekly", 1.0, flag, 4) for t, months in flags.items() for m, flag in months.items()]
    status = spark.createDataFrame(
        rows, "tenancy_ref long, month string, tenancy_type string, last_balance double, in_arrears int, periods long")
    monkeypatch.setattr(plans, "monthly_arrears_status", lambda *_: status.withColumn("month", status.month.cast("date")))
    got = [tuple(r)[1:] for r in plans.arrears_duration_curve(spark, "").orderBy("months").collect()]
    assert [g[:4] for g in got] == [(1, 3, 1, 0), (2, 2, 0, 1), (3, 1, 1, 0)]
    assert [g[4] for g in got] == pytest.approx([2 / 3, 2 / 3, 0])


def test_onsets_are_streaks_with_a_month_before(spark):
    base = data_dir("sf0.01")
    status = ledger_plans.monthly_arrears_status(spark, base)
    before = status.selectExpr("tenancy_ref", "add_months(month, 1) event_date")
    streaks = ledger_plans.arrears_streaks(spark, base).join(before, ["tenancy_ref", "event_date"], "left_semi")
    assert plans.arrears_onset_by_household(spark, base).agg({"onsets": "sum"}).first()[0] == streaks.count()
