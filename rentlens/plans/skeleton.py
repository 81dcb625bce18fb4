"""Plans over the relational extracts: links, accounts, postcodes, attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import skeleton as ops
from rentlens.presets import ATTRIBUTE_CUTOFF, ATTRIBUTE_SPECS
from rentlens.sources import load_tables, scan_table

SKELETON_TABLES = (
    "tenancy_instances", "household_persons", "parties", "revenue_accounts",
    "hb_history", "tenancies", "tenancy_holdings", "address_usages", "addresses",
    "property_elements",
)


def household_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenancy instances expanded to each household member."""
    t = load_tables(spark, base_dir, ["tenancy_instances", "household_persons", "parties"])
    return ops.household_links(t["tenancy_instances"], t["household_persons"], t["parties"])


def rent_accounts_hb_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rent accounts with a housing-benefit history flag."""
    return ops.rent_accounts_hb_flag(
        scan_table(spark, base_dir, "revenue_accounts"), scan_table(spark, base_dir, "hb_history")
    )


def accounts_with_benefit_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rent accounts that have benefit history, with its size and first claim."""
    return ops.accounts_with_benefit_history(
        scan_table(spark, base_dir, "revenue_accounts"), scan_table(spark, base_dir, "hb_history")
    )


def tenancy_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postcode of each tenancy's property."""
    t = load_tables(spark, base_dir,
                    ["tenancies", "tenancy_holdings", "address_usages", "addresses"])
    return ops.tenancy_postcodes(
        t["tenancies"], t["tenancy_holdings"], t["address_usages"], t["addresses"]
    )


def garden_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdings flagged when the property has a garden element."""
    return ops.garden_flag(
        scan_table(spark, base_dir, "tenancy_holdings"),
        scan_table(spark, base_dir, "property_elements"),
    )


def live_attribute_versions(spark: SparkSession, base_dir: str,
                            cutoff: str = ATTRIBUTE_CUTOFF) -> DataFrame:
    """Property element versions valid after the cutoff."""
    return ops.live_attribute_versions(scan_table(spark, base_dir, "property_elements"), cutoff)


def property_attributes_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property elements widened to one column group per code."""
    return ops.property_attributes_wide(scan_table(spark, base_dir, "property_elements"))


def tenancy_skeleton(spark: SparkSession, base_dir: str, excluded_tenancies=()) -> DataFrame:
    """The 75-column wide tenancy table."""
    return ops.tenancy_skeleton(load_tables(spark, base_dir, SKELETON_TABLES), excluded_tenancies)


def skeleton_row_multiplicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per tenancy in the wide table and the entities behind them."""
    return ops.skeleton_row_multiplicity(load_tables(spark, base_dir, SKELETON_TABLES))


# Reference SQL (DuckDB) --------------------------------------------------

HOUSEHOLD_LINKS_SQL = """
SELECT i.tenancy_ref, i.household_ref, i.main_tenant_indicator, h.person_ref,
       h.hop_hou_refno, h.relationship, p.date_of_birth, p.language, p.gender,
       p.nationality, p.disabled, p.oap, p.marital_status, p.ethnic_origin,
       p.sexual_orientation, p.at_risk_indicator
FROM tenancy_instances i
JOIN household_persons h ON h.household_ref = i.household_ref
JOIN parties p ON p.person_ref = h.person_ref
"""

RENT_ACCOUNTS_HB_FLAG_SQL = """
SELECT a.account_number, a.tenancy_ref, a.account_start_date,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM hb_history h
                              WHERE h.account_number = a.account_number)
            THEN 1 ELSE 0 END AS INTEGER) AS had_hb
FROM revenue_accounts a
WHERE a.account_type = 'REN' AND a.tenancy_ref IS NOT NULL
"""

ACCOUNTS_WITH_BENEFIT_HISTORY_SQL = """
SELECT a.account_number, count(*) AS claim_rows, min(h.claim_start_date) AS first_claim_start
FROM revenue_accounts a JOIN hb_history h ON h.account_number = a.account_number
WHERE a.account_type = 'REN' AND a.tenancy_ref IS NOT NULL
GROUP BY a.account_number
"""

TENANCY_POSTCODES_SQL = """
SELECT t.tenancy_ref, h.property_ref, h.start_date AS holding_start_date,
       h.end_date AS holding_end_date, u.address_refno, u.usage_type, a.postcode
FROM tenancies t
LEFT JOIN tenancy_holdings h ON h.tenancy_ref = t.tenancy_ref
LEFT JOIN address_usages u ON u.property_ref = h.property_ref
LEFT JOIN addresses a ON a.address_refno = u.address_refno
"""

GARDEN_FLAG_SQL = """
SELECT h.tenancy_ref, h.property_ref,
       CAST(CASE WHEN g.property_ref IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_garden
FROM tenancy_holdings h
LEFT JOIN (SELECT property_ref FROM property_elements WHERE element_code = 'GDN') g
  ON g.property_ref = h.property_ref
"""

LIVE_ATTRIBUTE_VERSIONS_SQL = """
SELECT * FROM property_elements
WHERE element_end_date IS NULL OR element_end_date > DATE '2011-01-01'
"""


def _attribute_join_sql(left: str) -> str:
    """Chain of SQL left joins, one per attribute code, onto ``left``."""
    parts = []
    cols = []
    for i, spec in enumerate(ATTRIBUTE_SPECS):
        value = "element_numeric_value" if spec.numeric else "attribute_code"
        sel = [f"{value} AS {spec.column}"]
        cols.append(f"a{i}.{spec.column}")
        if spec.dates_prefix:
            sel += [f"start_date AS {spec.dates_prefix}_start_date",
                    f"element_end_date AS {spec.dates_prefix}_end_date"]
            cols += [f"a{i}.{spec.dates_prefix}_start_date", f"a{i}.{spec.dates_prefix}_end_date"]
        where = [f"element_code = '{spec.code}'"]
        if spec.cutoff:
            where.append(f"(element_end_date IS NULL OR element_end_date > DATE '{ATTRIBUTE_CUTOFF}')")
        if spec.required_attribute:
            where.append(f"attribute_code = '{spec.required_attribute}'")
        parts.append(
            f"LEFT JOIN (SELECT property_ref, {', '.join(sel)} FROM property_elements "
            f"WHERE {' AND '.join(where)}) a{i} ON a{i}.property_ref = {left}.property_ref"
        )
    return "\n".join(parts), ", ".join(cols)


_JOINS, _COLS = _attribute_join_sql("b")

PROPERTY_ATTRIBUTES_WIDE_SQL = f"""
SELECT b.property_ref, {_COLS}
FROM (SELECT DISTINCT property_ref FROM property_elements) b
{_JOINS}
"""

_SKJOINS, _SKCOLS = _attribute_join_sql("w")

SKELETON_CTE = f"""
sk_base AS (
    SELECT i.tenancy_ref, i.household_ref, i.start_date AS tci_start_date,
           i.successor_indicator, i.end_date AS tci_end_date, i.termination_reason,
           i.main_tenant_indicator, h.person_ref, h.hop_hou_refno, h.relationship,
           p.date_of_birth, p.language, p.gender, p.nationality, p.disabled, p.oap,
           p.marital_status, p.ethnic_origin, p.sexual_orientation, p.at_risk_indicator,
           r.account_number, r.account_start_date
    FROM tenancy_instances i
    JOIN household_persons h ON h.household_ref = i.household_ref
    JOIN parties p ON p.person_ref = h.person_ref
    JOIN revenue_accounts r ON r.tenancy_ref = i.tenancy_ref AND r.account_type = 'REN'
),
sk_hb AS (SELECT DISTINCT account_number FROM hb_history),
w AS (
    SELECT b.*, CAST(CASE WHEN hb.account_number IS NULL THEN 0 ELSE 1 END AS INTEGER) AS had_hb,
           t.tenure, t.status AS tcy_status, t.start_date AS tcy_start_date,
           t.ended_date AS tcy_ended_date, t.actual_end_date AS tcy_actual_end_date,
           th.property_ref, th.start_date, th.end_date,
           th.account_number AS tcy_account_number_check, u.address_refno, ad.postcode,
           CAST(CASE WHEN g.property_ref IS NULL THEN 0 ELSE 1 END AS INTEGER) AS has_garden
    FROM sk_base b
    LEFT JOIN sk_hb hb ON hb.account_number = b.account_number
    LEFT JOIN tenancies t ON t.tenancy_ref = b.tenancy_ref
    LEFT JOIN tenancy_holdings th ON th.tenancy_ref = b.tenancy_ref
    LEFT JOIN address_usages u ON u.property_ref = th.property_ref
    LEFT JOIN addresses ad ON ad.address_refno = u.address_refno
    LEFT JOIN (SELECT property_ref FROM property_elements WHERE element_code = 'GDN') g
      ON g.property_ref = th.property_ref
),
tenancy_skeleton AS (
    SELECT w.*, {_SKCOLS}
    FROM w
    {_SKJOINS}
    WHERE w.tenancy_ref IS NOT NULL AND w.main_tenant_indicator = 'Y'
)
"""

SKELETON_ROW_MULTIPLICITY_SQL = "WITH " + SKELETON_CTE + """
SELECT tenancy_ref, count(*) AS rows, count(DISTINCT person_ref) AS persons,
       count(DISTINCT account_number) AS accounts, count(DISTINCT property_ref) AS properties,
       count(*) = count(DISTINCT person_ref) AS one_row_per_person
FROM tenancy_skeleton GROUP BY tenancy_ref
"""

TENANCY_SKELETON_SQL = "WITH " + SKELETON_CTE + "SELECT * FROM tenancy_skeleton"
