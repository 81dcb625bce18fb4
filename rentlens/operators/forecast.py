"""Rent arrears and tenancies as they were known on past dates.

A forecast may only use what was on record at its cutoff: postings for earlier periods
that had been posted by then, and rows of other tables that had started.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.metrics import running_totals_desc
from rentlens.session import materialize

# Where each table has the date on which a row starts; the first one that is filled counts.
STARTS = {
    "tenancies": ("start_date",),
    "tenancy_instances": ("start_date",),
    "tenant_spells": ("hop_start_date", "tcy_act_start_date"),
    "revenue_accounts": ("account_start_date",),
    "hb_history": ("claim_start_date",),
    "tenancy_holdings": ("start_date",),
    "property_elements": ("start_date",),
}


def add_months(day: dt.date, months: int) -> dt.date:
    """The first of the month that lies ``months`` after that of ``day``."""
    years, month = divmod(day.month - 1 + months, 12)
    return dt.date(day.year + years, month + 1, 1)


def started_before(tables: dict[str, DataFrame], cutoff: dt.date) -> dict[str, DataFrame]:
    """The tables without rows that start on or after ``cutoff``; rows without a date stay."""
    return {
        name: df.where(F.coalesce(F.coalesce(*STARTS[name]) < F.lit(cutoff), F.lit(True))) if name in STARTS else df
        for name, df in tables.items()}


def known_monthly_status(ledger: DataFrame, cutoffs: Sequence[dt.date]) -> DataFrame:
    """Monthly arrears status as known at each cutoff, with a leading ``cutoff`` column.

    The ledger is read once.  Of the postings for a period, the last one before each cutoff
    counts, so only the last between two cutoffs is kept; a month's few postings then meet
    in one row, from which its status at every cutoff follows.  Re-delivered postings change
    nothing.
    """
    cutoffs = sorted(cutoffs)
    # The first cutoff at which a posting counts.
    since = F.coalesce(*[
        F.when((F.col("posted_at") < F.lit(c).cast("timestamp_ntz")) & (F.col("period_start") < F.lit(c)), F.lit(i))
        for i, c in enumerate(cutoffs)])
    months = (
        ledger.where(F.col("arrears_amount").isNotNull())
        .withColumn("since", since).where("since is not null")
        .groupBy("tenancy_ref", "period_start", "since")
        .agg(F.max(F.struct("posted_at", "entry_id", "tenancy_type", "arrears_amount")).alias("k"))
        .groupBy("tenancy_ref", F.trunc("period_start", "month").alias("month"))
        .agg(F.collect_list(F.struct("period_start", "k", "since")).alias("postings")))
    at = F.explode(F.array(*[F.struct(F.lit(c).alias("cutoff"), F.lit(i).alias("i")) for i, c in enumerate(cutoffs)]))
    known = months.select("tenancy_ref", "month", "postings", at.alias("at")).select(
        "at.cutoff", "tenancy_ref", "month", F.filter("postings", lambda p: p["since"] <= F.col("at.i")).alias("known"))
    return known.where(F.size("known") > 0).withColumn("last", F.array_max("known")["k"]).select(
        "cutoff", "tenancy_ref", "month", "last.tenancy_type", F.col("last.arrears_amount").alias("last_balance"),
        (F.col("last.arrears_amount") > 0).cast("int").alias("in_arrears"),
        F.size(F.array_distinct("known.period_start")).cast("long").alias("periods"))


def with_priority(scored: DataFrame, score: str = "probability", key: str = "tenancy_ref") -> DataFrame:
    """Add ``priority``: 1 for the highest score, ties by lower key.

    Counts per distinct score give the number of rows ahead, so no task sorts all rows.
    """
    scored = materialize(scored)
    counts = scored.groupBy(score).agg(F.count("*").alias("n"))
    ahead = running_totals_desc(counts, score, ["n"]).select(score, (F.col("cum_n") - F.col("n")).alias("ahead"))
    place = F.row_number().over(Window.partitionBy(score).orderBy(key))
    return scored.join(ahead, score).withColumn("priority", (F.col("ahead") + place).cast("long")).drop("ahead")
