"""Relational plans against their reference SQL on generated and odd tables."""

import pytest

from rentlens.operators.skeleton import SKELETON_COLUMNS, property_attributes_wide
from rentlens.plans import skeleton as plans
from rentlens.presets import ATTRIBUTE_SPECS
from tests.conftest import DATASETS, assert_matches_sql, data_dir

CASES = [
    (plans.household_links, plans.HOUSEHOLD_LINKS_SQL),
    (plans.rent_accounts_hb_flag, plans.RENT_ACCOUNTS_HB_FLAG_SQL),
    (plans.accounts_with_benefit_history, plans.ACCOUNTS_WITH_BENEFIT_HISTORY_SQL),
    (plans.tenancy_postcodes, plans.TENANCY_POSTCODES_SQL),
    (plans.garden_flag, plans.GARDEN_FLAG_SQL),
    (plans.live_attribute_versions, plans.LIVE_ATTRIBUTE_VERSIONS_SQL),
    (plans.property_attributes_wide, plans.PROPERTY_ATTRIBUTES_WIDE_SQL),
    (plans.tenancy_skeleton, plans.TENANCY_SKELETON_SQL),
    (plans.skeleton_row_multiplicity, plans.SKELETON_ROW_MULTIPLICITY_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, dataset, plan, sql):
    base = data_dir(dataset)
    assert_matches_sql(plan(spark, base), sql, base)


def test_skeleton_has_75_columns():
    assert len(SKELETON_COLUMNS) == 75


def test_elements_are_scanned_once(spark):
    for plan in (plans.property_attributes_wide, plans.tenancy_skeleton, plans.skeleton_row_multiplicity):
        text = plan(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert text.count("element_code#") and text.count("Relation [property_ref") >= 1
        scans = [line for line in text.splitlines() if "Relation" in line and "element_code" in line]
        assert len(scans) == 1


def test_versions_multiply(spark):
    """Hand-worked rows: two bed counts, one repeated; one category; a property without either."""
    rows = [(1, "BED", None, 2.0), (1, "BED", None, 3.0), (1, "BED", None, 3.0), (1, "HCAT", "GEN", None),
            (2, "XXX", "A", None), (None, "BED", None, 9.0)]
    elements = spark.createDataFrame(
        [(*r, None, None) for r in rows],
        "property_ref long, element_code string, attribute_code string, element_numeric_value double, "
        "start_date date, element_end_date date")
    wide = property_attributes_wide(elements)
    bed = next(s.column for s in ATTRIBUTE_SPECS if s.code == "BED")
    category = next(s.column for s in ATTRIBUTE_SPECS if s.code == "HCAT" and not s.required_attribute)
    got = sorted((r.property_ref or 0, r[bed] or 0, r[category] or "") for r in wide.collect())
    assert got == [(0, 0, ""), (1, 2.0, "GEN"), (1, 3.0, "GEN"), (1, 3.0, "GEN"), (2, 0, "")]
