"""Plans over spells, parties and arrears events: who lived where, when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import household as ops
from rentlens.plans import ledger as ledger_plans
from rentlens.plans.ledger import STREAKS_CTE
from rentlens.sources import scan_table, write_csv, write_table

COMPOSITION_DATE = "2016-01-01"


def spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "tenant_spells")


def parties(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_table(spark, base_dir, "parties")


def valid_spells(spark: SparkSession, base_dir: str, excluded_persons=()) -> DataFrame:
    """Spells whose person moved in before the tenancy ended."""
    return ops.valid_spells(spells(spark, base_dir), excluded_persons)


def household_membership(spark: SparkSession, base_dir: str, excluded_persons=()) -> DataFrame:
    """Cleaned residence intervals with demographics, gated on birth dates."""
    return ops.household_membership(
        spells(spark, base_dir), parties(spark, base_dir), excluded_persons
    )


def membership_cleaning_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and tenancies after each membership cleaning stage."""
    return ops.membership_cleaning_counts(spells(spark, base_dir), parties(spark, base_dir))


def tenancies_complete_birth_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenancies passing or failing the birth-date gate."""
    return ops.tenancies_complete_birth_dates(spells(spark, base_dir), parties(spark, base_dir))


def spell_date_anomalies(spark: SparkSession, base_dir: str,
                         future_after: str = "2020-01-01") -> DataFrame:
    """Spells with suspicious dates, by kind."""
    return ops.spell_date_anomalies(spells(spark, base_dir), parties(spark, base_dir),
                                    future_after)


def _events_and_members(spark, base_dir):
    return (
        ledger_plans.arrears_streaks(spark, base_dir),
        household_membership(spark, base_dir),
    )


def residents_at_event(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """People living in the tenancy on each arrears event's date."""
    events, members = _events_and_members(spark, base_dir)
    return ops.residents_at_event(events, members, as_of)


def event_household_features(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Household composition on the first day of each arrears streak."""
    events, members = _events_and_members(spark, base_dir)
    return ops.event_household_features(events, members, as_of)


def events_without_residents(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Arrears events with nobody resident on their date."""
    events, members = _events_and_members(spark, base_dir)
    return ops.events_without_residents(events, members, as_of)


def event_main_tenant_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrears events whose residents have no main tenant or several."""
    events, members = _events_and_members(spark, base_dir)
    return ops.event_main_tenant_conflicts(events, members)


def household_composition_at(spark: SparkSession, base_dir: str,
                             on_date: dt.date | str = COMPOSITION_DATE) -> DataFrame:
    """Composition of every tenancy's household on one date."""
    return ops.household_composition_at(household_membership(spark, base_dir), on_date)


def member_category_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demographic 0/1 indicators per household member."""
    return ops.member_category_indicators(household_membership(spark, base_dir))


def event_indicator_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Head count per demographic indicator on each arrears event's date."""
    events, members = _events_and_members(spark, base_dir)
    return ops.event_indicator_counts(events, members)


def preview_rows(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """First n membership rows in a fixed order."""
    return ops.preview_rows(household_membership(spark, base_dir), n)


def write_membership(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the membership table as Parquet."""
    write_table(household_membership(spark, base_dir), out_path)


def event_features_job(spark: SparkSession, base_dir: str, out_dir: str, as_of=None):
    """Write the event features as CSV and return the unmatched events.

    The unmatched events (no resident on the event date) are written beside
    the features as their own table and returned for inspection.
    """
    events, members = _events_and_members(spark, base_dir)
    write_csv(ops.event_household_features(events, members, as_of), f"{out_dir}/event_features")
    unmatched = ops.events_without_residents(events, members, as_of)
    write_table(unmatched, f"{out_dir}/events_without_residents")
    return unmatched


# Reference SQL (DuckDB) --------------------------------------------------

VALID_SPELLS_CTE = """
valid_spells AS (
    SELECT * FROM tenant_spells
    WHERE hop_start_date IS NOT NULL
      AND (tcy_act_end_date IS NULL OR hop_start_date < tcy_act_end_date)
)
"""

MEMBERSHIP_CTE = VALID_SPELLS_CTE + """,
hm_joined AS (
    SELECT v.tenancy_ref, v.household_ref, v.main_tenant_indicator,
           CASE WHEN v.hop_start_date > v.tcy_act_start_date THEN v.hop_start_date
                ELSE v.tcy_act_start_date END AS move_in_date,
           CASE WHEN v.hop_end_date IS NULL THEN v.tcy_act_end_date
                WHEN v.tcy_act_end_date IS NULL THEN v.hop_end_date
                WHEN v.hop_end_date < v.tcy_act_end_date THEN v.hop_end_date
                ELSE v.tcy_act_end_date END AS move_out_date,
           v.person_ref, p.date_of_birth, p.language, p.gender, p.nationality,
           p.disabled, p.oap, p.marital_status, p.ethnic_origin,
           p.at_risk_indicator, p.sexual_orientation
    FROM valid_spells v JOIN parties p ON p.person_ref = v.person_ref
),
hm_gated AS (
    SELECT * FROM hm_joined j
    WHERE NOT EXISTS (SELECT 1 FROM hm_joined k
                      WHERE k.tenancy_ref = j.tenancy_ref AND k.date_of_birth IS NULL)
),
hm_clamped AS (
    SELECT tenancy_ref, household_ref, main_tenant_indicator,
           CASE WHEN date_of_birth > move_in_date THEN
                    CASE WHEN date_of_birth > move_out_date THEN NULL ELSE date_of_birth END
                ELSE move_in_date END AS move_in_date,
           move_out_date, person_ref, date_of_birth, language, gender, nationality,
           disabled, oap, marital_status, ethnic_origin, at_risk_indicator,
           sexual_orientation
    FROM hm_gated
),
household_membership AS (
    SELECT * FROM hm_clamped WHERE move_in_date IS NOT NULL
)
"""

VALID_SPELLS_SQL = "WITH " + VALID_SPELLS_CTE + "SELECT * FROM valid_spells"

HOUSEHOLD_MEMBERSHIP_SQL = "WITH " + MEMBERSHIP_CTE + "SELECT * FROM household_membership"

TENANCIES_COMPLETE_BIRTH_DATES_SQL = "WITH " + VALID_SPELLS_CTE + """
SELECT v.tenancy_ref, count(*) AS members,
       count(*) FILTER (WHERE p.date_of_birth IS NULL) AS missing_birth_dates,
       count(*) FILTER (WHERE p.date_of_birth IS NULL) = 0 AS kept
FROM valid_spells v JOIN parties p ON p.person_ref = v.person_ref
GROUP BY v.tenancy_ref
"""

MEMBERSHIP_CLEANING_COUNTS_SQL = "WITH " + MEMBERSHIP_CTE + """,
stages AS (
    SELECT 'spells' AS stage, 1 AS position, count(*) AS rows,
           count(DISTINCT tenancy_ref) AS tenancies FROM tenant_spells
    UNION ALL SELECT 'valid_start', 2, count(*), count(DISTINCT tenancy_ref) FROM valid_spells
    UNION ALL SELECT 'joined', 3, count(*), count(DISTINCT tenancy_ref) FROM hm_joined
    UNION ALL SELECT 'birth_date_gate', 4, count(*), count(DISTINCT tenancy_ref) FROM hm_gated
    UNION ALL SELECT 'final', 5, count(*), count(DISTINCT tenancy_ref) FROM household_membership
)
SELECT stage, CAST(position AS INTEGER) AS position, rows, tenancies FROM stages
"""

SPELL_DATE_ANOMALIES_SQL = """
WITH s AS (
    SELECT t.*, p.date_of_birth
    FROM tenant_spells t LEFT JOIN parties p ON p.person_ref = t.person_ref
),
k AS (
    SELECT 'null_start' AS kind, tenancy_ref FROM s WHERE hop_start_date IS NULL
    UNION ALL SELECT 'start_on_or_after_tenancy_end', tenancy_ref FROM s
        WHERE hop_start_date >= tcy_act_end_date
    UNION ALL SELECT 'future_start', tenancy_ref FROM s WHERE hop_start_date > DATE '2020-01-01'
    UNION ALL SELECT 'start_before_tenancy', tenancy_ref FROM s
        WHERE hop_start_date < tcy_act_start_date
    UNION ALL SELECT 'end_before_start', tenancy_ref FROM s WHERE hop_end_date < hop_start_date
    UNION ALL SELECT 'born_after_start', tenancy_ref FROM s WHERE date_of_birth > hop_start_date
),
kinds AS (
    SELECT * FROM (VALUES ('null_start'), ('start_on_or_after_tenancy_end'),
        ('future_start'), ('start_before_tenancy'), ('end_before_start'),
        ('born_after_start')) v(kind)
)
SELECT kinds.kind, count(k.kind) AS rows, count(DISTINCT k.tenancy_ref) AS tenancies
FROM kinds LEFT JOIN k ON k.kind = kinds.kind
GROUP BY kinds.kind
"""

RESIDENTS_CTE = STREAKS_CTE + "," + MEMBERSHIP_CTE + """,
rs_all AS (
    SELECT e.tenancy_ref, e.event_date, m.person_ref, m.main_tenant_indicator,
           m.date_of_birth, m.language, m.gender, m.nationality, m.disabled,
           m.marital_status, m.ethnic_origin, m.at_risk_indicator, m.sexual_orientation,
           row_number() OVER (
               PARTITION BY e.tenancy_ref, e.event_date, m.person_ref
               ORDER BY m.move_in_date,
                        CASE WHEN m.main_tenant_indicator = 'Y' THEN 0 ELSE 1 END,
                        m.main_tenant_indicator NULLS LAST) AS prn
    FROM arrears_streaks e
    JOIN household_membership m
      ON m.tenancy_ref = e.tenancy_ref
     AND m.move_in_date < e.event_date
     AND (m.move_out_date IS NULL OR e.event_date < m.move_out_date)
),
residents AS (
    SELECT *, datediff('day', date_of_birth, event_date) / 365.25 AS age
    FROM rs_all WHERE prn = 1
),
features AS (
    SELECT tenancy_ref, event_date, count(*) AS num_people,
           count(*) FILTER (WHERE age < 18) AS num_children,
           count(*) FILTER (WHERE age >= 18) AS num_adults,
           count(*) FILTER (WHERE age > 65) AS num_oaps,
           avg(age) FILTER (WHERE age >= 18) AS avg_adult_age,
           arg_max(age, person_ref) FILTER (WHERE main_tenant_indicator = 'Y') AS main_ten_age,
           count(*) FILTER (WHERE main_tenant_indicator = 'Y') AS main_tenants
    FROM residents GROUP BY tenancy_ref, event_date
)
"""

RESIDENTS_AT_EVENT_SQL = "WITH " + RESIDENTS_CTE + """
SELECT tenancy_ref, event_date, person_ref, main_tenant_indicator, date_of_birth, age,
       age < 18 AS is_child, age >= 18 AS is_adult, age > 65 AS is_oap
FROM residents
"""

EVENT_HOUSEHOLD_FEATURES_SQL = "WITH " + RESIDENTS_CTE + """
SELECT e.tenancy_ref, e.event_date, e.tenancy_type, e.consec_months, e.long_term_indicator,
       f.num_children, f.num_adults, f.num_oaps, f.avg_adult_age, f.main_ten_age
FROM arrears_streaks e
LEFT JOIN features f ON f.tenancy_ref = e.tenancy_ref AND f.event_date = e.event_date
"""

EVENTS_WITHOUT_RESIDENTS_SQL = "WITH " + RESIDENTS_CTE + """
SELECT e.tenancy_ref, e.event_date, e.tenancy_type, e.consec_months, e.long_term_indicator,
       CAST(0 AS BIGINT) AS num_people
FROM arrears_streaks e
WHERE NOT EXISTS (SELECT 1 FROM features f
                  WHERE f.tenancy_ref = e.tenancy_ref AND f.event_date = e.event_date)
"""

EVENT_MAIN_TENANT_CONFLICTS_SQL = "WITH " + RESIDENTS_CTE + """
SELECT tenancy_ref, event_date, num_people AS residents, main_tenants
FROM features WHERE main_tenants <> 1
"""

HOUSEHOLD_COMPOSITION_AT_SQL = "WITH " + MEMBERSHIP_CTE + f""",
hc_all AS (
    SELECT tenancy_ref, person_ref, main_tenant_indicator,
           datediff('day', date_of_birth, DATE '{COMPOSITION_DATE}') / 365.25 AS age,
           row_number() OVER (
               PARTITION BY tenancy_ref, person_ref
               ORDER BY move_in_date,
                        CASE WHEN main_tenant_indicator = 'Y' THEN 0 ELSE 1 END,
                        main_tenant_indicator NULLS LAST) AS prn
    FROM household_membership
    WHERE move_in_date < DATE '{COMPOSITION_DATE}'
      AND (move_out_date IS NULL OR DATE '{COMPOSITION_DATE}' < move_out_date)
),
hc AS (
    SELECT tenancy_ref, count(*) AS num_people,
           count(*) FILTER (WHERE age < 18) AS num_children,
           count(*) FILTER (WHERE age >= 18) AS num_adults,
           count(*) FILTER (WHERE age > 65) AS num_oaps,
           avg(age) FILTER (WHERE age >= 18) AS avg_adult_age,
           arg_max(age, person_ref) FILTER (WHERE main_tenant_indicator = 'Y') AS main_ten_age
    FROM hc_all WHERE prn = 1 GROUP BY tenancy_ref
)
SELECT t.tenancy_ref, coalesce(hc.num_people, 0) AS num_people, hc.num_children,
       hc.num_adults, hc.num_oaps, hc.avg_adult_age, hc.main_ten_age
FROM (SELECT DISTINCT tenancy_ref FROM household_membership) t
LEFT JOIN hc ON hc.tenancy_ref = t.tenancy_ref
"""

INDICATORS_CTE = """
mc_recoded AS (
    SELECT person_ref,
        CASE WHEN language = 'ENGLISH' THEN language
             WHEN language IS NOT NULL THEN 'not_ENGLISH' END AS language,
        gender,
        CASE WHEN nationality = 'BRITISH' THEN nationality
             WHEN nationality IS NOT NULL THEN 'not_BRITISH' END AS nationality,
        CASE WHEN disabled IS NULL OR at_risk_indicator IS NULL THEN 'ND'
             WHEN disabled = 'Y' OR at_risk_indicator = 'Y' THEN 'Y'
             WHEN disabled = 'N' AND at_risk_indicator = 'N' THEN 'N'
             ELSE '0' END AS disability,
        CASE WHEN marital_status IN ('SING', 'MAR') THEN marital_status
             WHEN marital_status IS NOT NULL THEN 'not_married_not_single' END AS marital_status,
        CASE WHEN ethnic_origin IN ('1', '12', '13') THEN ethnic_origin
             WHEN ethnic_origin IS NOT NULL THEN 'other' END AS ethnic_origin,
        at_risk_indicator,
        CASE WHEN sexual_orientation = 'HET' THEN sexual_orientation
             WHEN sexual_orientation IS NOT NULL THEN 'not_HET' END AS sexual_orientation
    FROM (SELECT DISTINCT person_ref, language, gender, nationality, disabled,
                 marital_status, ethnic_origin, at_risk_indicator, sexual_orientation
          FROM household_membership)
),
mc_long AS (
    SELECT person_ref, 'Lang_writ' AS prefix, language AS v, false AS drop_first, true AS has_nan FROM mc_recoded
    UNION ALL SELECT person_ref, 'Gender', gender, true, true FROM mc_recoded
    UNION ALL SELECT person_ref, 'Nationality', nationality, false, true FROM mc_recoded
    UNION ALL SELECT person_ref, 'disability', disability, true, false FROM mc_recoded
    UNION ALL SELECT person_ref, 'Marital_stat', marital_status, false, true FROM mc_recoded
    UNION ALL SELECT person_ref, 'Ethnicity', ethnic_origin, false, true FROM mc_recoded
    UNION ALL SELECT person_ref, 'At_risk', at_risk_indicator, true, true FROM mc_recoded
    UNION ALL SELECT person_ref, 'Sexual_orientation', sexual_orientation, false, true FROM mc_recoded
),
mc_levels AS (
    SELECT prefix, v AS level, drop_first,
           row_number() OVER (PARTITION BY prefix ORDER BY v) AS pos
    FROM (SELECT DISTINCT prefix, v, drop_first FROM mc_long WHERE v IS NOT NULL)
),
mc_indicators AS (
    SELECT prefix, prefix || '_' || level AS indicator, level FROM mc_levels
    WHERE NOT (drop_first AND pos = 1)
    UNION ALL
    SELECT DISTINCT prefix, prefix || '_nan', NULL FROM mc_long WHERE has_nan
),
person_indicators AS (
    SELECT l.person_ref, i.indicator,
           CAST(CASE WHEN (i.level IS NULL AND l.v IS NULL) OR l.v = i.level
                     THEN 1 ELSE 0 END AS INTEGER) AS value
    FROM mc_long l JOIN mc_indicators i ON i.prefix = l.prefix
)
"""

MEMBER_CATEGORY_INDICATORS_SQL = (
    "WITH " + MEMBERSHIP_CTE + "," + INDICATORS_CTE + "SELECT * FROM person_indicators"
)

EVENT_INDICATOR_COUNTS_SQL = "WITH " + RESIDENTS_CTE + "," + INDICATORS_CTE + """
SELECT r.tenancy_ref, r.event_date, p.indicator, CAST(sum(p.value) AS BIGINT) AS head_count
FROM residents r JOIN person_indicators p ON p.person_ref = r.person_ref
GROUP BY r.tenancy_ref, r.event_date, p.indicator
"""

PREVIEW_ROWS_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, tenancy_ref, person_ref, move_in_date,
       move_out_date, main_tenant_indicator, date_of_birth
FROM household_membership
WINDOW w AS (ORDER BY tenancy_ref NULLS FIRST, person_ref NULLS FIRST, move_in_date NULLS FIRST,
             household_ref NULLS FIRST, main_tenant_indicator NULLS FIRST,
             move_out_date NULLS FIRST, date_of_birth NULLS FIRST, language NULLS FIRST,
             gender NULLS FIRST, nationality NULLS FIRST, disabled NULLS FIRST, oap NULLS FIRST,
             marital_status NULLS FIRST, ethnic_origin NULLS FIRST,
             at_risk_indicator NULLS FIRST, sexual_orientation NULLS FIRST)
QUALIFY row_number() OVER w <= 5
"""
