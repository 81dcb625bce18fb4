"""Household plans against their reference SQL on generated and odd tables."""

import pytest

from rentlens.plans import household as plans
from tests.conftest import DATASETS, assert_matches_sql, data_dir

CASES = [
    (plans.valid_spells, plans.VALID_SPELLS_SQL),
    (plans.household_membership, plans.HOUSEHOLD_MEMBERSHIP_SQL),
    (plans.tenancies_complete_birth_dates, plans.TENANCIES_COMPLETE_BIRTH_DATES_SQL),
    (plans.membership_cleaning_counts, plans.MEMBERSHIP_CLEANING_COUNTS_SQL),
    (plans.spell_date_anomalies, plans.SPELL_DATE_ANOMALIES_SQL),
    (plans.residents_at_event, plans.RESIDENTS_AT_EVENT_SQL),
    (plans.event_household_features, plans.EVENT_HOUSEHOLD_FEATURES_SQL),
    (plans.events_without_residents, plans.EVENTS_WITHOUT_RESIDENTS_SQL),
    (plans.event_main_tenant_conflicts, plans.EVENT_MAIN_TENANT_CONFLICTS_SQL),
    (plans.household_composition_at, plans.HOUSEHOLD_COMPOSITION_AT_SQL),
    (plans.member_category_indicators, plans.MEMBER_CATEGORY_INDICATORS_SQL),
    (plans.event_indicator_counts, plans.EVENT_INDICATOR_COUNTS_SQL),
    (plans.preview_rows, plans.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, dataset, plan, sql):
    base = data_dir(dataset)
    assert_matches_sql(plan(spark, base), sql, base)
