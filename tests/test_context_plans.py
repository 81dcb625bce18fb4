"""Districts and benefit against their reference SQL, and odd postcodes."""

import pytest

from rentlens.plans import context as plans
from tests.conftest import DATASETS, assert_matches_sql, data_dir

CASES = [
    (plans.arrears_by_postcode_district, plans.ARREARS_BY_POSTCODE_DISTRICT_SQL),
    (plans.benefit_at_arrears_events, plans.BENEFIT_AT_ARREARS_EVENTS_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, dataset, plan, sql):
    assert_matches_sql(plan(spark, data_dir(dataset)), sql, data_dir(dataset))


def test_districts(spark):
    """Postcodes made up for the test, with odd case and spacing."""
    codes = {" n1 9xy ": "N1", "SW1A 1aa": "SW1A", "e16an": "E1", "6AN": None, None: None}
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = {r.c: r.d for r in df.select("c", plans.postcode_district(df.c).alias("d")).collect()}
    assert got == codes
