"""Plans over the rent ledger: effective balances, monthly status, streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import ledger as ops
from rentlens.sources import scan_table, write_table


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "rent_ledger")


def effective_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger with re-deliveries and superseded postings removed."""
    return ops.effective_ledger(ledger(spark, base_dir))


def monthly_arrears_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-arrears flag of each tenancy at the end of each month."""
    return ops.monthly_arrears_status(effective_ledger(spark, base_dir))


def arrears_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One arrears event per run of consecutive months in arrears."""
    return ops.arrears_streaks(monthly_arrears_status(spark, base_dir))


def tenancy_arrears_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-tenancy arrears history summary."""
    return ops.tenancy_arrears_summary(monthly_arrears_status(spark, base_dir))


def arrears_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenancies in arrears per month and account type."""
    return ops.arrears_trend(monthly_arrears_status(spark, base_dir))


def ledger_ingest_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery checks of the ledger per posting month."""
    return ops.ledger_ingest_validation(ledger(spark, base_dir))


def numeric_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of effective balances per account type."""
    return ops.effective_balance_profile(effective_ledger(spark, base_dir))


def write_effective_ledger(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Materialise the effective ledger as a Parquet table."""
    write_table(effective_ledger(spark, base_dir), out_path)


# Reference SQL (DuckDB) --------------------------------------------------

EFFECTIVE_LEDGER_CTE = """
el_postings AS (
    SELECT DISTINCT entry_id, tenancy_ref, account_number, tenancy_type,
           period_start, arrears_amount, posted_at
    FROM rent_ledger
    WHERE arrears_amount IS NOT NULL
),
el_counts AS (
    SELECT tenancy_ref, period_start, count(DISTINCT entry_id) AS postings
    FROM el_postings
    GROUP BY tenancy_ref, period_start
),
el_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenancy_ref, period_start
        ORDER BY posted_at DESC, entry_id DESC) AS rn
    FROM el_postings
),
effective_ledger AS (
    SELECT r.tenancy_ref, r.period_start, r.tenancy_type, r.account_number,
           r.arrears_amount, r.entry_id, r.posted_at, c.postings
    FROM el_ranked r
    JOIN el_counts c ON c.tenancy_ref = r.tenancy_ref AND c.period_start = r.period_start
    WHERE r.rn = 1
)
"""

MONTHLY_STATUS_CTE = EFFECTIVE_LEDGER_CTE + """,
ms_ranked AS (
    SELECT *, CAST(date_trunc('month', period_start) AS DATE) AS month,
           row_number() OVER (
               PARTITION BY tenancy_ref, date_trunc('month', period_start)
               ORDER BY period_start DESC) AS mrn,
           count(*) OVER (
               PARTITION BY tenancy_ref, date_trunc('month', period_start)) AS periods
    FROM effective_ledger
),
monthly_arrears_status AS (
    SELECT tenancy_ref, month, tenancy_type, arrears_amount AS last_balance,
           CAST(CASE WHEN arrears_amount > 0 THEN 1 ELSE 0 END AS INTEGER) AS in_arrears,
           periods
    FROM ms_ranked WHERE mrn = 1
)
"""

STREAKS_CTE = MONTHLY_STATUS_CTE + """,
st_islands AS (
    SELECT tenancy_ref, month, tenancy_type,
           (year(month) * 12 + month(month))
             - row_number() OVER (PARTITION BY tenancy_ref ORDER BY month) AS grp
    FROM monthly_arrears_status
    WHERE in_arrears = 1
),
arrears_streaks AS (
    SELECT tenancy_ref, min(month) AS event_date,
           arg_min(tenancy_type, month) AS tenancy_type,
           CAST(count(*) AS INTEGER) AS consec_months,
           CAST(CASE WHEN count(*) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS long_term_indicator,
           max(month) AS end_month
    FROM st_islands
    GROUP BY tenancy_ref, grp
)
"""

SUMMARY_CTE = STREAKS_CTE + """,
su_status AS (
    SELECT tenancy_ref, count(*) AS total_months,
           sum(in_arrears) AS months_in_arrears,
           max(month) AS last_month,
           arg_max(in_arrears, month) AS last_arrears_status,
           arg_max(tenancy_type, month) AS tenancy_type
    FROM monthly_arrears_status GROUP BY tenancy_ref
),
su_streaks AS (
    SELECT tenancy_ref, max(consec_months) AS max_consec,
           count(*) FILTER (WHERE consec_months >= 6) AS long_term
    FROM arrears_streaks GROUP BY tenancy_ref
),
tenancy_arrears_summary AS (
    SELECT s.tenancy_ref, s.tenancy_type, s.total_months,
           CAST(s.months_in_arrears AS DOUBLE) * 100.0 / s.total_months AS percentage_in_arrears,
           CAST(coalesce(k.max_consec, 0) AS BIGINT) AS max_consec_months,
           CAST(coalesce(k.long_term, 0) AS BIGINT) AS longterm_arrears_num,
           CAST(coalesce(c.consec_months, 0) AS BIGINT) AS current_arrears_length,
           s.last_arrears_status
    FROM su_status s
    LEFT JOIN su_streaks k ON k.tenancy_ref = s.tenancy_ref
    LEFT JOIN arrears_streaks c
      ON c.tenancy_ref = s.tenancy_ref AND c.end_month = s.last_month
)
"""

EFFECTIVE_LEDGER_SQL = "WITH " + EFFECTIVE_LEDGER_CTE + "SELECT * FROM effective_ledger"

MONTHLY_ARREARS_STATUS_SQL = (
    "WITH " + MONTHLY_STATUS_CTE + "SELECT * FROM monthly_arrears_status"
)

ARREARS_STREAKS_SQL = (
    "WITH " + STREAKS_CTE
    + "SELECT tenancy_ref, event_date, tenancy_type, consec_months, long_term_indicator"
    " FROM arrears_streaks"
)

TENANCY_ARREARS_SUMMARY_SQL = (
    "WITH " + SUMMARY_CTE + "SELECT * FROM tenancy_arrears_summary"
)

ARREARS_TREND_SQL = "WITH " + MONTHLY_STATUS_CTE + """
SELECT month, tenancy_type, count(*) AS tenancies,
       CAST(sum(in_arrears) AS BIGINT) AS in_arrears,
       sum(in_arrears) / count(*) AS share_in_arrears
FROM monthly_arrears_status
GROUP BY month, tenancy_type
"""

LEDGER_INGEST_VALIDATION_SQL = "WITH " + EFFECTIVE_LEDGER_CTE + """,
li_entries AS (
    SELECT entry_id, any_value(arrears_amount) AS arrears_amount,
           any_value(posted_at) AS posted_at, any_value(period_start) AS period_start,
           count(*) AS copies
    FROM rent_ledger GROUP BY entry_id
)
SELECT CAST(date_trunc('month', e.posted_at) AS DATE) AS posting_month,
       CAST(sum(e.copies) AS BIGINT) AS rows,
       count(*) AS entries,
       CAST(sum(e.copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE e.arrears_amount IS NULL) AS null_amounts,
       count(*) FILTER (WHERE e.posted_at > CAST(e.period_start + INTERVAL 31 DAY AS TIMESTAMP)) AS late_entries,
       count(*) FILTER (WHERE e.arrears_amount IS NOT NULL AND k.entry_id IS NULL) AS superseded
FROM li_entries e
LEFT JOIN effective_ledger k ON k.entry_id = e.entry_id
GROUP BY 1
"""
