"""Profiling plans: first checks after loading and before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import profiling as ops
from rentlens.operators.modelling import MODELLING_COLUMNS
from rentlens.plans import ledger as ledger_plans
from rentlens.plans import modelling as modelling_plans
from rentlens.plans.ledger import EFFECTIVE_LEDGER_CTE
from rentlens.plans.modelling import MODELLING_CTE
from rentlens.schemas import BASE_TABLES
from rentlens.sources import load_tables

NUMERIC_MODEL_COLUMNS = (
    "has_garden", "n_beds", "had_hb", "total_months", "percentage_in_arrears",
    "max_consec_months", "longterm_arrears_num", "current_arrears_length",
    "last_arrears_status",
)
TEXT_MODEL_COLUMNS = tuple(
    c for c in MODELLING_COLUMNS if c not in NUMERIC_MODEL_COLUMNS and c != "tenancy_ref"
)


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape, types and non-null counts of every base table."""
    return ops.table_profile(load_tables(spark, base_dir, BASE_TABLES))


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the numeric modelling columns."""
    return ops.numeric_profile(modelling_plans.modelling_table(spark, base_dir),
                               NUMERIC_MODEL_COLUMNS)


def categorical_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, distinct values and top value of each text modelling column."""
    return ops.categorical_profile(modelling_plans.modelling_table(spark, base_dir),
                                   TEXT_MODEL_COLUMNS)


def categorical_distinct_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of the text columns of people and addresses."""
    return ops.categorical_distinct_approx(load_tables(spark, base_dir, ["parties", "addresses"]))


def resident_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenancies and arrears rate per value of each text modelling column."""
    return ops.resident_profile(modelling_plans.modelling_table(spark, base_dir),
                                TEXT_MODEL_COLUMNS, "last_arrears_status")


def raw_feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise-complete correlation of the numeric modelling columns."""
    return ops.pairwise_correlation(modelling_plans.modelling_table(spark, base_dir),
                                    NUMERIC_MODEL_COLUMNS)


def feature_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every pair of encoded model features over all rows."""
    prepared, encoder = modelling_plans.encode_model_table(
        modelling_plans.modelling_table(spark, base_dir)
    )
    return ops.correlation_matrix(spark, prepared, "features_vec", encoder.feature_names())


def correlation_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute correlation of each unordered pair of encoded features."""
    return ops.correlation_pairs(feature_correlation_matrix(spark, base_dir))


def top_abs_correlations(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n most strongly correlated encoded feature pairs."""
    return ops.top_abs_correlations(correlation_pairs(spark, base_dir), n)


# Reference SQL (DuckDB) --------------------------------------------------

NUMERIC_PROFILE_SQL = "WITH " + MODELLING_CTE + ", np_long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS x FROM modelling_table"
    for c in NUMERIC_MODEL_COLUMNS
) + """)
SELECT "column", count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
       quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM np_long GROUP BY "column"
"""

CATEGORICAL_PROFILE_SQL = "WITH " + MODELLING_CTE + ", cp_long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", coalesce({c}, 'ND') AS v FROM modelling_table"
    for c in TEXT_MODEL_COLUMNS
) + """),
cp_counts AS (SELECT "column", v, count(*) AS n FROM cp_long GROUP BY "column", v),
cp_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, v) AS rn,
           sum(n) OVER (PARTITION BY "column") AS total,
           count(*) OVER (PARTITION BY "column") AS uniq
    FROM cp_counts
)
SELECT "column", CAST(total AS BIGINT) AS count, uniq AS unique, v AS top, n AS freq
FROM cp_ranked WHERE rn = 1
"""

RESIDENT_PROFILE_SQL = "WITH " + MODELLING_CTE + ", rp_long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, last_arrears_status FROM modelling_table"
    for c in TEXT_MODEL_COLUMNS
) + """)
SELECT "column", value, count(*) AS tenancies,
       count(*) FILTER (WHERE last_arrears_status = 1) AS in_arrears,
       count(*) FILTER (WHERE last_arrears_status = 1) / count(*) AS arrears_rate
FROM rp_long GROUP BY "column", value
"""

RAW_FEATURE_CORRELATION_SQL = "WITH " + MODELLING_CTE + ", rc AS (" + " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS pairs, "
    f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) AS r FROM modelling_table"
    for a in NUMERIC_MODEL_COLUMNS for b in NUMERIC_MODEL_COLUMNS
) + """)
SELECT column_a, column_b, pairs,
       CASE WHEN pairs >= 2 AND NOT isnan(r) THEN r END AS corr
FROM rc
"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, c.column_name, CAST(c.position AS INTEGER) AS position, "
    f"c.data_type, (SELECT count(*) FROM {t}) AS rows, c.non_null FROM ("
    + " UNION ALL ".join(
        f"SELECT '{f.name}' AS column_name, {i + 1} AS position, "
        f"'{ops._type_name(f.dataType)}' AS data_type, "
        f"(SELECT count({f.name}) FROM {t}) AS non_null"
        for i, f in enumerate(schema.fields)
    ) + ") c"
    for t, schema in __import__("rentlens.schemas", fromlist=["TABLE_SCHEMAS"]).TABLE_SCHEMAS.items()
)

NUMERIC_PROFILE_APPROX_EXACT_SQL = "WITH " + EFFECTIVE_LEDGER_CTE + """
SELECT tenancy_type, count(arrears_amount) AS count, avg(arrears_amount) AS mean,
       min(arrears_amount) AS min, max(arrears_amount) AS max
FROM effective_ledger GROUP BY tenancy_type
"""
