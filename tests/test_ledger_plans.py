"""Ledger plans against their reference SQL on generated and odd tables."""

import pytest

from rentlens.plans import ledger as plans
from tests.conftest import DATASETS, assert_matches_sql, data_dir

CASES = [
    (plans.effective_ledger, plans.EFFECTIVE_LEDGER_SQL),
    (plans.monthly_arrears_status, plans.MONTHLY_ARREARS_STATUS_SQL),
    (plans.arrears_streaks, plans.ARREARS_STREAKS_SQL),
    (plans.tenancy_arrears_summary, plans.TENANCY_ARREARS_SUMMARY_SQL),
    (plans.arrears_trend, plans.ARREARS_TREND_SQL),
    (plans.ledger_ingest_validation, plans.LEDGER_INGEST_VALIDATION_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, dataset, plan, sql):
    base = data_dir(dataset)
    assert_matches_sql(plan(spark, base), sql, base)
