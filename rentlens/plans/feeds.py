"""Arrears events as CSV feeds, and what is derived from feeds read back from disk."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import household as ops
from rentlens.plans import household as household_plans
from rentlens.plans.ledger import arrears_streaks
from rentlens.session import materialize, work_root
from rentlens.sources import read_csv, write_csv, write_table

FEEDS = ("monthly", "weekly")
LONG_TERM_MONTHS = 6


def write_feed(events: DataFrame, path: str) -> None:
    """One CSV file of events: a nameless row number, tenancy, first day, length.

    The file is written by a single task, which streams its rows.
    """
    write_csv(events.coalesce(1).select(
        F.monotonically_increasing_id().alias(""),
        F.col("tenancy_ref").alias("Tenancy Ref"),
        F.date_format("event_date", "yyyy-MM-dd").alias("DatesArrears"),
        F.col("consec_months").alias("ConsecMonths"),
    ), path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Events of one feed file: tenancy_ref, event_date, consec_months."""
    return read_csv(spark, path).select(
        F.col("Tenancy Ref").cast("bigint").alias("tenancy_ref"),
        F.to_date("DatesArrears", "yyyy-MM-dd").alias("event_date"),
        F.col("ConsecMonths").cast("int").alias("consec_months"),
    )


def write_event_feeds(events: DataFrame, out_dir: str) -> dict[str, str]:
    """Write events by tenancy type; the paths of monthly, weekly and rejects.

    Events of any other type go to the rejects, so none is lost.
    """
    events = materialize(events)
    known = F.coalesce(F.col("tenancy_type").isin(*FEEDS), F.lit(False))
    paths = {kind: f"{out_dir.rstrip('/')}/{kind}" for kind in (*FEEDS, "rejected")}
    for kind, path in paths.items():
        write_feed(events.where(~known if kind == "rejected" else F.col("tenancy_type") == kind), path)
    return paths


def _fresh_feeds(spark: SparkSession, base_dir: str, out_dir: str | None) -> dict[str, str]:
    out_dir = out_dir or f"{work_root(spark)}/rentlens-feeds/{uuid.uuid4().hex}"
    return write_event_feeds(arrears_streaks(spark, base_dir), out_dir)


def _stacked(spark: SparkSession, paths: dict[str, str], name: str) -> DataFrame:
    parts = [read_feed(spark, path).withColumn(name, F.lit(kind)) for kind, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def arrears_event_feeds(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the arrears events as feed files and return what the files hold."""
    return _stacked(spark, _fresh_feeds(spark, base_dir, out_dir), "feed").select(
        "feed", "tenancy_ref", "event_date", "consec_months")


def arrears_events_persons_info(spark: SparkSession, base_dir: str, monthly_path: str | None = None,
                                weekly_path: str | None = None) -> DataFrame:
    """Every event of the two feeds with its household's features and head counts.

    Without paths the feeds are written first.  An event without residents keeps its
    row with nulls; repeated lines stay repeated.
    """
    if monthly_path is None or weekly_path is None:
        fresh = _fresh_feeds(spark, base_dir, None)
        monthly_path, weekly_path = monthly_path or fresh["monthly"], weekly_path or fresh["weekly"]
    household_plans.household_membership(spark, base_dir).createOrReplaceTempView("household_membership")
    members = materialize(spark.table("household_membership"))
    lines = _stacked(spark, {"monthly": monthly_path, "weekly": weekly_path}, "tenancy_type").withColumn(
        "long_term_indicator", (F.col("consec_months") >= LONG_TERM_MONTHS).cast("int"))
    # Equal lines are described once and repeated at the end.
    events = materialize(lines.groupBy(*lines.columns).agg(F.count("*").alias("copies")))
    days = events.select("tenancy_ref", "event_date").distinct()
    counts = ops.event_indicator_counts(days, members).groupBy("tenancy_ref", "event_date").agg(
        F.map_from_entries(F.collect_list(F.struct("indicator", "head_count"))).alias("head_counts"))
    return (
        ops.event_household_features(events, members)
        .join(counts, ["tenancy_ref", "event_date"], "left")
        .withColumn("copies", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
        .select("tenancy_ref", "event_date", "tenancy_type", "consec_months", "long_term_indicator",
                "num_children", "num_adults", "num_oaps", "avg_adult_age", "main_ten_age", "head_counts")
    )


def persons_info_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the full export as CSV, one column per indicator; return events without residents.

    These are written beside the export as a table of their own.
    """
    info = materialize(arrears_events_persons_info(spark, base_dir))
    names = [r[0] for r in info.select(F.explode(F.map_keys("head_counts"))).distinct().orderBy("col").collect()]
    write_csv(info.select(*[c for c in info.columns if c != "head_counts"],
                          *[F.col("head_counts")[n].alias(n) for n in names]), f"{out_dir}/persons_info")
    unmatched = info.where("num_adults is null").drop("head_counts")
    write_table(unmatched, f"{out_dir}/events_without_residents")
    return unmatched


CAUSES = ("no_spell", "no_valid_start", "unknown_people", "unknown_birth_date", "no_move_in_date",
          "not_moved_in", "moved_out", "between_residents")


def events_with_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrears events without residents, each with the first cause that holds."""
    spells, parties = household_plans.spells(spark, base_dir), household_plans.parties(spark, base_dir)
    members = materialize(household_plans.household_membership(spark, base_dir))
    events = ops.events_without_residents(arrears_streaks(spark, base_dir), members)
    # How far each tenancy gets through the cleaning of its spells.
    known = parties.select("person_ref", "date_of_birth", F.lit(1).alias("known"))
    valid = F.coalesce(ops.valid_spell_condition(), F.lit(False))
    stages = spells.join(known, "person_ref", "left").groupBy("tenancy_ref").agg(
        F.count_if(valid).alias("valid"), F.count_if(valid & F.col("known").isNotNull()).alias("joined"),
        F.count_if(valid & F.col("known").isNotNull() & F.col("date_of_birth").isNull()).alias("undated"))
    far = F.lit("9999-12-31").cast("date")
    stays = members.groupBy("tenancy_ref").agg(
        F.min("move_in_date").alias("first_in"), F.max(F.coalesce("move_out_date", far)).alias("last_out"))
    holds = (F.col("valid").isNull(), F.col("valid") == 0, F.col("joined") == 0, F.col("undated") > 0,
             F.col("first_in").isNull(), F.col("first_in") >= F.col("event_date"),
             F.col("last_out") <= F.col("event_date"))
    cause = F.coalesce(*[F.when(h, F.lit(c)) for h, c in zip(holds, CAUSES)], F.lit(CAUSES[-1]))
    return (events.join(stages, "tenancy_ref", "left").join(stays, "tenancy_ref", "left")
            .select(*events.columns, cause.alias("cause")))


def unmatched_event_causes(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Why arrears events have no residents: events and tenancies per cause.

    With ``out_path`` the events themselves are written there with their causes.
    """
    events = materialize(events_with_cause(spark, base_dir))
    if out_path:
        write_table(events, out_path)
    counts = events.groupBy("cause").agg(
        F.count("*").alias("events"), F.count_if(F.col("long_term_indicator") == 1).alias("long_term_events"),
        F.count_distinct("tenancy_ref").alias("tenancies"))
    every = spark.createDataFrame([(c,) for c in CAUSES], "cause string")
    return every.join(counts, "cause", "left").na.fill(0)
