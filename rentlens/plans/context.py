"""Arrears in context: where they concentrate, and whether benefit was in payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.skeleton import rent_accounts
from rentlens.plans.ledger import MONTHLY_STATUS_CTE, STREAKS_CTE, arrears_streaks, monthly_arrears_status
from rentlens.sources import load_tables


def postcode_district(postcode: Column) -> Column:
    """Outward part of a postcode, whatever its case and spacing; null if it is too short."""
    plain = F.upper(F.regexp_replace(postcode, r"(?U)\s+", ""))
    return F.when(F.length(plain) >= 5, F.left(plain, F.length(plain) - 3))


def arrears_by_postcode_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenancies, arrears rate and money owed per postcode district.

    A tenancy counts where its latest property is, at that property's primary address.
    """
    t = load_tables(spark, base_dir, ["tenancy_holdings", "address_usages", "addresses"])
    last = monthly_arrears_status(spark, base_dir).groupBy("tenancy_ref").agg(
        F.max(F.struct("month", "in_arrears", "last_balance")).alias("last"))
    latest = F.min(F.struct(F.col("start_date").isNull(), -F.unix_date("start_date"), "property_ref"))
    homes = t["tenancy_holdings"].where("property_ref is not null").groupBy("tenancy_ref").agg(
        latest.getField("property_ref").alias("property_ref"))
    primary = t["address_usages"].where("usage_type = 'PRIM'").groupBy("property_ref").agg(
        F.min("address_refno").alias("address_refno"))
    places = primary.join(t["addresses"], "address_refno").select(
        "property_ref", postcode_district(F.col("postcode")).alias("district"))
    owing = F.col("last.in_arrears") == 1
    return (
        last.join(homes, "tenancy_ref", "left").join(places, "property_ref", "left")
        .groupBy("district")
        .agg(F.count("*").alias("tenancies"), F.count_if(owing).alias("in_arrears"),
             F.coalesce(F.sum(F.when(owing, F.col("last.last_balance"))), F.lit(0.0)).alias("amount_owed"))
        .select("district", "tenancies", "in_arrears",
                (F.col("in_arrears") / F.col("tenancies")).alias("arrears_rate"), "amount_owed")
    )


def benefit_at_arrears_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether housing benefit was current, lapsed or never claimed as each streak began."""
    t = load_tables(spark, base_dir, ["revenue_accounts", "hb_history"])
    claims = (
        t["hb_history"].where("claim_end_date is null or claim_end_date >= claim_start_date")
        .join(rent_accounts(t["revenue_accounts"]).select("account_number", "tenancy_ref"), "account_number")
        .select("tenancy_ref", "claim_start_date", "claim_end_date")
    )
    day = F.col("event_date")
    covers = (F.col("claim_start_date") <= day) & (F.col("claim_end_date").isNull() | (F.col("claim_end_date") >= day))
    events = arrears_streaks(spark, base_dir).select(
        "tenancy_ref", "event_date", "consec_months", "long_term_indicator")
    found = events.join(claims, "tenancy_ref", "left").groupBy(*events.columns).agg(
        F.count_if(covers).alias("covering"),
        F.max(F.when(F.col("claim_end_date") < day, F.col("claim_end_date"))).alias("ended"))
    status = F.when(F.col("covering") > 0, "current").when(F.col("ended").isNotNull(), "lapsed").otherwise("none")
    return found.withColumn("benefit_status", status).select(
        *events.columns, "benefit_status",
        F.when(F.col("benefit_status") == "lapsed", F.datediff(day, "ended")).alias("days_since_benefit"))


# Reference SQL (DuckDB) --------------------------------------------------

ARREARS_BY_POSTCODE_DISTRICT_SQL = "WITH " + MONTHLY_STATUS_CTE + r""",
last AS (
    SELECT * FROM monthly_arrears_status
    QUALIFY row_number() OVER (PARTITION BY tenancy_ref ORDER BY month DESC) = 1
),
homes AS (
    SELECT * FROM tenancy_holdings WHERE property_ref IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenancy_ref
                               ORDER BY start_date DESC NULLS LAST, property_ref) = 1
),
prim AS (
    SELECT property_ref, min(address_refno) AS address_refno FROM address_usages
    WHERE usage_type = 'PRIM' GROUP BY ALL
),
codes AS (
    SELECT l.*, upper(regexp_replace(a.postcode, '[\s\x{a0}]+', '', 'g')) AS code
    FROM last l LEFT JOIN homes h ON h.tenancy_ref = l.tenancy_ref
    LEFT JOIN prim p ON p.property_ref = h.property_ref
    LEFT JOIN addresses a ON a.address_refno = p.address_refno
)
SELECT CASE WHEN length(code) >= 5 THEN left(code, length(code) - 3) END AS district,
       count(*) AS tenancies, count(*) FILTER (in_arrears = 1) AS in_arrears,
       count(*) FILTER (in_arrears = 1) / count(*) AS arrears_rate,
       coalesce(sum(last_balance) FILTER (in_arrears = 1), 0) AS amount_owed
FROM codes GROUP BY 1
"""

BENEFIT_AT_ARREARS_EVENTS_SQL = "WITH " + STREAKS_CTE + """,
claims AS (
    SELECT r.tenancy_ref, h.claim_start_date AS s, coalesce(h.claim_end_date, DATE '9999-12-31') AS e
    FROM hb_history h JOIN revenue_accounts r ON r.account_number = h.account_number
    WHERE r.account_type = 'REN' AND (h.claim_end_date IS NULL OR h.claim_end_date >= h.claim_start_date)
),
found AS (
    SELECT tenancy_ref, event_date, consec_months, long_term_indicator,
           EXISTS (SELECT 1 FROM claims c WHERE c.tenancy_ref = a.tenancy_ref
                   AND a.event_date BETWEEN c.s AND c.e) AS current,
           (SELECT max(c.e) FROM claims c WHERE c.tenancy_ref = a.tenancy_ref
            AND c.e < a.event_date) AS ended
    FROM arrears_streaks a
)
SELECT tenancy_ref, event_date, consec_months, long_term_indicator,
       CASE WHEN current THEN 'current' WHEN ended IS NOT NULL THEN 'lapsed' ELSE 'none' END AS benefit_status,
       CASE WHEN NOT current THEN date_diff('day', ended, event_date) END AS days_since_benefit
FROM found
"""
