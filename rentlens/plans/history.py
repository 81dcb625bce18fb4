"""How arrears begin and last, and what earlier tenancies tell about a new one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.operators.household import event_household_features
from rentlens.operators.ledger import arrears_runs
from rentlens.plans.household import MEMBERSHIP_CTE, household_membership
from rentlens.plans.ledger import MONTHLY_STATUS_CTE, STREAKS_CTE, monthly_arrears_status
from rentlens.sources import load_tables


def arrears_duration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """The estimated share of streaks that outlast each number of months, by account type.

    The end of a streak is on record if the following month has a status.  Other streaks
    count as at risk for as long as they were seen, so they don't look shorter than they
    may be (a product-limit estimate).
    """
    runs = arrears_runs(monthly_arrears_status(spark, base_dir))
    following = F.lead("month").over(Window.partitionBy("tenancy_ref").orderBy("month"))
    streaks = (
        runs.withColumn("goes_on", F.coalesce(following == F.add_months("month", 1), F.lit(False)))
        .where("in_arrears = 1").groupBy("tenancy_ref", "run_start").agg(
            F.min_by("tenancy_type", "month").alias("tenancy_type"), F.max("run_pos").alias("months"),
            F.max_by("goes_on", "month").alias("end_known")))
    lengths = streaks.groupBy("tenancy_type", "months").agg(
        F.count_if("end_known").alias("ended"), F.count_if(~F.col("end_known")).alias("open_ended"))
    every = lengths.groupBy("tenancy_type").agg(F.max("months").alias("longest")).select(
        "tenancy_type", F.explode(F.sequence(F.lit(1), "longest")).alias("months"))
    # One row per type and month of length: few enough for a window per type.
    by_type = Window.partitionBy("tenancy_type").orderBy("months")
    left = by_type.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    table = (
        every.join(lengths, (every.months == lengths.months) & every.tenancy_type.eqNullSafe(lengths.tenancy_type), "left")
        .select(every.tenancy_type, every.months, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ended", "open_ended")])
        .withColumn("at_risk", F.sum(F.col("ended") + F.col("open_ended")).over(left)))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        by_type.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return table.select("tenancy_type", "months", "at_risk", "ended", "open_ended", lasting.alias("share_lasting"))


def arrears_onset_by_household(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often arrears begin in each kind of household, per month without arrears before.

    Households are counted by children, adults and pensioners on the first of the month;
    months in which nobody is known to live there share a row of nulls.
    """
    before = Window.partitionBy("tenancy_ref").orderBy("month")
    at_risk = (
        monthly_arrears_status(spark, base_dir)
        .withColumns({"last_month": F.lag("month").over(before), "last_status": F.lag("in_arrears").over(before)})
        .where((F.col("last_month") == F.add_months("month", -1)) & (F.col("last_status") == 0))
        .select("tenancy_ref", F.col("month").alias("event_date"), "in_arrears"))
    kinds = ("num_children", "num_adults", "num_oaps")
    return (
        event_household_features(at_risk, household_membership(spark, base_dir))
        .groupBy(*kinds, "tenancy_ref").agg(F.count("*").alias("months"), F.sum("in_arrears").alias("onsets"))
        .groupBy(*kinds).agg(F.count("*").alias("tenancies"), F.sum("months").alias("months_at_risk"),
                             F.sum("onsets").alias("onsets"))
        .withColumn("onset_rate", F.col("onsets") / F.col("months_at_risk")))


def earlier_tenancy_arrears(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrears record and debt of a household's earlier tenancies when a new one began."""
    t = load_tables(spark, base_dir, ["tenancies", "tenancy_instances"])
    held = t["tenancy_instances"].select("household_ref", "tenancy_ref").distinct().join(
        t["tenancies"].where("start_date is not null").select("tenancy_ref", "start_date"), "tenancy_ref")
    old = held.select("household_ref", F.col("tenancy_ref").alias("earlier"), F.col("start_date").alias("earlier_start"))
    pairs = held.join(old, "household_ref").where("earlier_start < start_date").select(
        "tenancy_ref", "earlier", F.trunc("start_date", "month").alias("began")).distinct()
    record = arrears_runs(monthly_arrears_status(spark, base_dir)).select(
        F.col("tenancy_ref").alias("earlier"), "month", "in_arrears", "run_pos", "last_balance")
    each = (
        pairs.join(record, (pairs.earlier == record.earlier) & (record.month < pairs.began), "left")
        .groupBy("tenancy_ref", pairs.earlier).agg(
            F.count("month").alias("months"), F.sum("in_arrears").alias("late"), F.max("run_pos").alias("longest"),
            F.max_by("last_balance", "month").alias("balance")))
    none = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return each.groupBy("tenancy_ref").agg(
        F.count("*").alias("earlier_tenancies"), F.sum("months").alias("months_on_record"),
        none(F.sum("late")).alias("months_in_arrears"), none(F.max("longest")).alias("max_consec_months"),
        F.sum(F.greatest("balance", F.lit(0.0))).alias("amount_owed"))


# Reference SQL (DuckDB) --------------------------------------------------

ARREARS_DURATION_CURVE_SQL = "WITH " + STREAKS_CTE + """,
dc AS (
    SELECT s.tenancy_type, s.consec_months AS months, n.month IS NOT NULL AS known
    FROM arrears_streaks s LEFT JOIN monthly_arrears_status n
      ON n.tenancy_ref = s.tenancy_ref AND n.month = s.end_month + INTERVAL 1 MONTH
),
dc_months AS (
    SELECT tenancy_type, unnest(range(1, max(months) + 1)) AS months FROM dc GROUP BY tenancy_type
),
dc_table AS (
    SELECT m.tenancy_type, CAST(m.months AS INTEGER) AS months,
           count(*) FILTER (WHERE dc.months >= m.months) AS at_risk,
           count(*) FILTER (WHERE dc.months = m.months AND known) AS ended,
           count(*) FILTER (WHERE dc.months = m.months AND NOT known) AS open_ended
    FROM dc_months m JOIN dc ON dc.tenancy_type IS NOT DISTINCT FROM m.tenancy_type
    GROUP BY m.tenancy_type, m.months
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY tenancy_type ORDER BY months) AS share_lasting
FROM dc_table
"""

ARREARS_ONSET_BY_HOUSEHOLD_SQL = "WITH " + MONTHLY_STATUS_CTE + "," + MEMBERSHIP_CTE + """,
ob_risk AS (
    SELECT s.tenancy_ref, s.month, s.in_arrears
    FROM monthly_arrears_status s JOIN monthly_arrears_status p
      ON p.tenancy_ref = s.tenancy_ref AND p.month = s.month - INTERVAL 1 MONTH AND p.in_arrears = 0
),
ob_people AS (
    SELECT r.tenancy_ref, r.month, m.person_ref,
           datediff('day', arg_min(m.date_of_birth, m.move_in_date), r.month) / 365.25 AS age
    FROM ob_risk r JOIN household_membership m
      ON m.tenancy_ref = r.tenancy_ref AND m.move_in_date < r.month
     AND (m.move_out_date IS NULL OR r.month < m.move_out_date)
    GROUP BY r.tenancy_ref, r.month, m.person_ref
),
ob_homes AS (
    SELECT tenancy_ref, month, count(*) FILTER (WHERE age < 18) AS num_children,
           count(*) FILTER (WHERE age >= 18) AS num_adults, count(*) FILTER (WHERE age > 65) AS num_oaps
    FROM ob_people GROUP BY tenancy_ref, month
)
SELECT h.num_children, h.num_adults, h.num_oaps, count(DISTINCT r.tenancy_ref) AS tenancies,
       count(*) AS months_at_risk, CAST(sum(r.in_arrears) AS BIGINT) AS onsets,
       sum(r.in_arrears) / count(*) AS onset_rate
FROM ob_risk r LEFT JOIN ob_homes h ON h.tenancy_ref = r.tenancy_ref AND h.month = r.month
GROUP BY h.num_children, h.num_adults, h.num_oaps
"""

EARLIER_TENANCY_ARREARS_SQL = "WITH " + MONTHLY_STATUS_CTE + """,
et_pairs AS (
    SELECT DISTINCT t.tenancy_ref, e.tenancy_ref AS earlier, date_trunc('month', t.start_date) AS began
    FROM tenancies t JOIN tenancy_instances a ON a.tenancy_ref = t.tenancy_ref
    JOIN tenancy_instances b ON b.household_ref = a.household_ref
    JOIN tenancies e ON e.tenancy_ref = b.tenancy_ref AND e.start_date < t.start_date
),
et_months AS (
    SELECT p.tenancy_ref, p.earlier, s.month, s.in_arrears, s.last_balance,
           row_number() OVER (PARTITION BY p.tenancy_ref, p.earlier ORDER BY s.month DESC) AS back,
           year(s.month) * 12 + month(s.month) - row_number() OVER (
               PARTITION BY p.tenancy_ref, p.earlier, s.in_arrears ORDER BY s.month) AS island
    FROM et_pairs p JOIN monthly_arrears_status s ON s.tenancy_ref = p.earlier AND s.month < p.began
),
et_runs AS (
    SELECT tenancy_ref, count(*) AS months FROM et_months WHERE in_arrears = 1 GROUP BY tenancy_ref, earlier, island
)
SELECT p.tenancy_ref, count(*) AS earlier_tenancies,
       (SELECT count(*) FROM et_months m WHERE m.tenancy_ref = p.tenancy_ref) AS months_on_record,
       (SELECT count(*) FROM et_months m WHERE m.tenancy_ref = p.tenancy_ref AND in_arrears = 1) AS months_in_arrears,
       coalesce((SELECT max(months) FROM et_runs r WHERE r.tenancy_ref = p.tenancy_ref), 0) AS max_consec_months,
       coalesce((SELECT sum(last_balance) FROM et_months m
                 WHERE m.tenancy_ref = p.tenancy_ref AND back = 1 AND last_balance > 0), 0) AS amount_owed
FROM et_pairs p GROUP BY p.tenancy_ref
"""
