"""Profiles and correlations: reference SQL, bounds and brute force."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.operators.profiling import numeric_profile
from rentlens.plans import ledger as ledger_plans
from rentlens.plans import modelling as modelling_plans
from rentlens.plans import profiling as plans
from tests.conftest import DATASETS, assert_matches_sql, data_dir

CASES = [
    (plans.table_profile, plans.TABLE_PROFILE_SQL),
    (plans.numeric_profile, plans.NUMERIC_PROFILE_SQL),
    (plans.categorical_profile, plans.CATEGORICAL_PROFILE_SQL),
    (plans.resident_profile, plans.RESIDENT_PROFILE_SQL),
    (plans.raw_feature_correlation, plans.RAW_FEATURE_CORRELATION_SQL),
]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_plan_matches_sql(spark, dataset, plan, sql):
    base = data_dir(dataset)
    assert_matches_sql(plan(spark, base), sql, base, rel=1e-7)


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_estimates_within_five_percent(spark, dataset):
    base = data_dir(dataset)
    con = duckdb.connect()
    for r in plans.categorical_distinct_approx(spark, base).collect():
        exact = con.sql(
            f"SELECT count(DISTINCT {r['column_name']}) FROM "
            f"read_parquet('{base}/{r['table_name']}.parquet')").fetchall()[0][0]
        assert abs(r["distinct_values"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_quantiles_within_rank_bound(spark, dataset):
    base = data_dir(dataset)
    eff = ledger_plans.effective_ledger(spark, base).toPandas()
    for r in ledger_plans.numeric_profile_approx(spark, base).collect():
        vals = np.sort(eff.loc[eff.tenancy_type == r["tenancy_type"], "arrears_amount"].to_numpy())
        n = len(vals)
        assert r["count"] == n
        assert r["min"] == vals[0] and r["max"] == vals[-1]
        assert r["mean"] == pytest.approx(vals.mean())
        for p, name in [(0.05, "q05"), (0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")]:
            ranks = np.nonzero(vals == r[name])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n


def test_feature_correlation_matches_numpy(spark):
    base = data_dir("sf0.01")
    prepared, encoder = modelling_plans.encode_model_table(modelling_plans.modelling_table(spark, base))
    names = encoder.feature_names()
    x = np.array([r["features_vec"].toArray() for r in prepared.select("features_vec").collect()])
    got = {(r["feature_a"], r["feature_b"]): r["corr"]
           for r in plans.feature_correlation_matrix(spark, base).collect()}
    assert len(got) == len(names) ** 2
    sd = x.std(axis=0)
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            if sd[i] == 0 or sd[j] == 0:
                assert got[(a, b)] is None
            else:
                expected = np.corrcoef(x[:, i], x[:, j])[0, 1]
                assert got[(a, b)] == pytest.approx(expected, abs=1e-9)


def test_top_pairs_are_ordered(spark):
    base = data_dir("sf0.01")
    pairs = plans.correlation_pairs(spark, base).collect()
    assert all(p["feature_a"] < p["feature_b"] for p in pairs)
    top = plans.top_abs_correlations(spark, base, 10).collect()
    assert [t["rank"] for t in top] == list(range(1, 11))
    ordered = sorted(pairs, key=lambda p: (p["abs_corr"] is None, -(p["abs_corr"] or 0),
                                           p["feature_a"], p["feature_b"]))
    assert [(t["feature_a"], t["feature_b"]) for t in top] == [
        (p["feature_a"], p["feature_b"]) for p in ordered[:10]]


def test_numeric_profile_equals_exact_percentiles(spark):
    """Made-up columns: many distinct values, ties, one value, none, NaN and infinities."""
    r = np.random.default_rng(6)
    nan, inf = float("nan"), float("inf")
    rows = [(float(x), int(x) % 5 if i % 3 else None, 7.5 if i == 4 else None, None, [1.0, nan, 2.0, -inf, inf][i % 5])
            for i, x in enumerate(r.lognormal(3, 2, 3001))]
    df = spark.createDataFrame(rows, "many double, ties int, one double, none double, odd double")
    got = {x["column"]: x for x in numeric_profile(df, df.columns).collect()}
    want = df.agg(*[F.percentile(c, [0.25, 0.5, 0.75]).alias(c) for c in df.columns]).first()
    for c in df.columns:
        quartiles = [got[c][q] for q in ("q25", "q50", "q75")]
        assert quartiles == pytest.approx(want[c] or [None] * 3, nan_ok=True)
    assert got["many"]["std"] == pytest.approx(np.std([x[0] for x in rows], ddof=1))
    assert tuple(got["one"]) == ("one", 1, 7.5, None, 7.5, 7.5, 7.5, 7.5, 7.5)
    assert tuple(got["none"]) == ("none", 0, *[None] * 7)
    assert numeric_profile(df.limit(0), ["many"]).first()["count"] == 0
