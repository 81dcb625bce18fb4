"""Rent ledger: effective balances, monthly status, arrears streaks, summaries.

The ledger is the one table that grows without bound (every posting of every
account, plus corrections and re-deliveries), and a single block-lease
tenancy can hold a large share of it.  Every step here therefore reduces with
hash aggregations that combine map-side before the shuffle: a hot tenancy or
a re-delivered entry collapses to one row per map task instead of flooding one
reducer.  Only after the ledger is down to one row per tenancy and month --
a size bounded by the calendar -- do windows partition by tenancy alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_TERM_MONTHS = 6


def month_index(col: Column) -> Column:
    """Months since year 0, so consecutive calendar months differ by one."""
    return F.year(col) * 12 + F.month(col)


def unique_postings(ledger: DataFrame) -> DataFrame:
    """Collapse re-delivered rows: rows sharing an entry_id are identical copies.

    Grouping on every column is a plain distinct that hash-aggregates on the
    map side, so even an entry delivered millions of times reaches the shuffle
    once per map task.  ``copies`` keeps the number of deliveries.
    """
    return ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("copies"))


def effective_ledger(ledger: DataFrame) -> DataFrame:
    """One balance per tenancy and period: the latest non-null posting.

    Postings with a null amount are ignored.  Among the rest, the latest
    ``posted_at`` wins and ``entry_id`` breaks ties, so a late correction
    overrides earlier postings whatever order the rows arrive in.
    ``postings`` counts the distinct non-null entries of the period.
    """
    kept = F.max(
        F.struct(
            F.col("posted_at"),
            F.col("entry_id"),
            F.col("tenancy_type"),
            F.col("account_number"),
            F.col("arrears_amount"),
        )
    )
    return (
        unique_postings(ledger.where(F.col("arrears_amount").isNotNull()))
        .groupBy("tenancy_ref", "period_start")
        .agg(kept.alias("k"), F.count(F.lit(1)).alias("postings"))
        .select(
            "tenancy_ref",
            "period_start",
            F.col("k.tenancy_type").alias("tenancy_type"),
            F.col("k.account_number").alias("account_number"),
            F.col("k.arrears_amount").alias("arrears_amount"),
            F.col("k.entry_id").alias("entry_id"),
            F.col("k.posted_at").alias("posted_at"),
            F.col("postings"),
        )
    )


def monthly_arrears_status(effective: DataFrame, keys: tuple[str, ...] = ("tenancy_ref",)) -> DataFrame:
    """Arrears status of each tenancy at the end of each calendar month.

    The month's last kept balance (latest ``period_start``) decides: positive
    means in arrears.  Weekly and monthly accounts follow the same rule.
    """
    last = F.max(
        F.struct(F.col("period_start"), F.col("arrears_amount"), F.col("tenancy_type"))
    )
    return (
        effective.groupBy(*keys, F.trunc("period_start", "month").alias("month"))
        .agg(last.alias("k"), F.count(F.lit(1)).alias("periods"))
        .select(
            *keys,
            "month",
            F.col("k.tenancy_type").alias("tenancy_type"),
            F.col("k.arrears_amount").alias("last_balance"),
            (F.col("k.arrears_amount") > 0).cast("int").alias("in_arrears"),
            F.col("periods"),
        )
    )


def arrears_runs(status: DataFrame, keys: tuple[str, ...] = ("tenancy_ref",)) -> DataFrame:
    """Mark each in-arrears month with the first month of its run.

    A run is a maximal stretch of consecutive calendar months in arrears; a
    month out of arrears or a month with no status row ends it.  One window
    pass per tenancy adds ``run_start`` (null when not in arrears) and
    ``run_pos`` (1 for the run's first month).  Status rows per tenancy are
    bounded by the months of history, so partitioning by tenancy is safe even
    for a tenancy that dominates the raw ledger.
    """
    w = Window.partitionBy(*keys).orderBy("month")
    flagged = status.withColumn(
        "_starts",
        (F.col("in_arrears") == 1)
        & (
            F.lag("in_arrears").over(w).isNull()
            | (F.lag("in_arrears").over(w) == 0)
            | (F.lag("month").over(w) != F.add_months(F.col("month"), -1))
        ),
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest_start = F.max(F.when(F.col("_starts"), F.col("month"))).over(running)
    return (
        flagged.withColumn(
            "run_start", F.when(F.col("in_arrears") == 1, latest_start)
        )
        .withColumn(
            "run_pos",
            (month_index(F.col("month")) - month_index(F.col("run_start")) + 1).cast("int"),
        )
        .drop("_starts")
    )


def arrears_streaks(status: DataFrame, long_term_months: int = LONG_TERM_MONTHS) -> DataFrame:
    """One arrears event per maximal run of consecutive months in arrears.

    The event is dated at the run's first month and carries that month's
    account type, the run length, and a long-term flag for runs of
    ``long_term_months`` or more.
    """
    return (
        arrears_runs(status)
        .where(F.col("in_arrears") == 1)
        .groupBy("tenancy_ref", "run_start")
        .agg(
            F.min_by("tenancy_type", "month").alias("tenancy_type"),
            F.count(F.lit(1)).cast("int").alias("consec_months"),
        )
        .select(
            "tenancy_ref",
            F.col("run_start").alias("event_date"),
            "tenancy_type",
            "consec_months",
            (F.col("consec_months") >= long_term_months).cast("int").alias(
                "long_term_indicator"
            ),
        )
    )


def tenancy_arrears_summary(
    status: DataFrame, long_term_months: int = LONG_TERM_MONTHS, keys: tuple[str, ...] = ("tenancy_ref",)
) -> DataFrame:
    """Per tenancy: months on record, share in arrears, streak lengths, last status.

    Computed from the same window pass as the streaks: the longest streak is
    the highest run position, a long-term streak is one that reaches position
    ``long_term_months``, and ``current_arrears_length`` is the run position of
    the tenancy's last status month (0 when that month is not in arrears).
    ``keys`` may tell several histories of one tenancy apart.
    """
    return (
        arrears_runs(status, keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_months"),
            F.sum("in_arrears").alias("months_in_arrears"),
            F.max("run_pos").alias("max_run"),
            F.count_if(F.col("run_pos") == long_term_months).alias("long_term"),
            F.max(F.struct("month", "in_arrears", "run_pos", "tenancy_type")).alias("last"),
        )
        .select(
            *keys,
            F.col("last.tenancy_type").alias("tenancy_type"),
            "total_months",
            (F.col("months_in_arrears") * 100.0 / F.col("total_months")).alias(
                "percentage_in_arrears"
            ),
            F.coalesce(F.col("max_run"), F.lit(0)).cast("bigint").alias("max_consec_months"),
            F.col("long_term").alias("longterm_arrears_num"),
            F.coalesce(F.col("last.run_pos"), F.lit(0)).cast("bigint").alias(
                "current_arrears_length"
            ),
            F.col("last.in_arrears").alias("last_arrears_status"),
        )
    )


def arrears_trend(status: DataFrame) -> DataFrame:
    """Tenancies on record and in arrears per calendar month and account type."""
    return (
        status.groupBy("month", "tenancy_type")
        .agg(
            F.count(F.lit(1)).alias("tenancies"),
            F.sum("in_arrears").cast("bigint").alias("in_arrears"),
        )
        .withColumn("share_in_arrears", F.col("in_arrears") / F.col("tenancies"))
    )


def ledger_ingest_validation(ledger: DataFrame, late_after_days: int = 31) -> DataFrame:
    """Delivery checks per calendar month of ``posted_at``.

    Counts delivered rows, distinct entries, re-delivered copies, entries with
    a null amount, entries posted more than ``late_after_days`` after their
    period, and entries overridden by a later posting of the same period.
    """
    late_cut = F.date_add(F.col("period_start"), late_after_days).cast("timestamp_ntz")
    # The kept posting of a period lies in the last month with an amount, so counts per
    # month tell how many were overridden, and the ledger is read once.
    months = unique_postings(ledger).groupBy(
        "tenancy_ref", "period_start", F.trunc("posted_at", "month").alias("posting_month")
    ).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("entries"),
        F.count("arrears_amount").alias("amounts"),
        F.count_if(F.col("posted_at") > late_cut).alias("late"),
    )
    with_amount = F.when(F.col("amounts") > 0, F.coalesce("posting_month", F.lit("0001-01-01").cast("date")))
    last = F.max(with_amount).over(Window.partitionBy("tenancy_ref", "period_start"))
    kept = F.coalesce((with_amount == F.col("last")).cast("int"), F.lit(0))
    return (
        months.withColumn("last", last)
        .groupBy("posting_month")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum("entries").cast("bigint").alias("entries"),
            F.sum(F.col("entries") - F.col("amounts")).cast("bigint").alias("null_amounts"),
            F.sum("late").cast("bigint").alias("late_entries"),
            F.sum(F.col("amounts") - kept).cast("bigint").alias("superseded"),
        )
        .select(
            "posting_month",
            "rows",
            "entries",
            (F.col("rows") - F.col("entries")).alias("repeated_rows"),
            "null_amounts",
            "late_entries",
            "superseded",
        )
    )


def effective_balance_profile(
    effective: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Count, mean, min, max and approximate quantiles of balances by account type.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges the
    sketches across partitions, so this reads the whole ledger in one pass
    without sorting it.  With the default accuracy the rank error is at most
    1/accuracy of the group size.
    """
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = F.percentile_approx("arrears_amount", probs, accuracy)
    return (
        effective.groupBy("tenancy_type")
        .agg(
            F.count("arrears_amount").alias("count"),
            F.avg("arrears_amount").alias("mean"),
            F.min("arrears_amount").alias("min"),
            q.alias("q"),
            F.max("arrears_amount").alias("max"),
        )
        .select(
            "tenancy_type", "count", "mean", "min",
            *[F.col("q")[i].alias(n) for i, n in enumerate(["q05", "q25", "q50", "q75", "q95"])],
            "max",
        )
    )
