"""Sinks: event feeds and event features written as CSV, side table as Parquet."""

import datetime as dt
import os

from rentlens.plans import feeds
from rentlens.plans import household as household_plans
from rentlens.plans import ledger as ledger_plans
from tests.conftest import data_dir


def test_event_feeds_round_trip(spark, scratch_dir):
    """What the files hold equals the events; each feed is one file with a header."""
    base = data_dir("sf0.01")
    got = feeds.arrears_event_feeds(spark, base, scratch_dir)
    streaks = ledger_plans.arrears_streaks(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(
        (r.tenancy_type, r.tenancy_ref, r.event_date, r.consec_months) for r in streaks.collect())
    for kind in ("monthly", "weekly", "rejected"):
        files = [f for f in os.listdir(os.path.join(scratch_dir, kind)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(scratch_dir, kind, files[0])) as file:
            assert file.readline().endswith("Tenancy Ref,DatesArrears,ConsecMonths\n")


def test_unknown_type_goes_to_rejects(spark, scratch_dir):
    """Events made up for the test."""
    events = spark.createDataFrame(
        [(1, dt.date(2015, 2, 1), "monthly", 3), (2, dt.date(2015, 3, 1), "Weekly", 1), (3, dt.date(2015, 3, 1), None, 1)],
        "tenancy_ref long, event_date date, tenancy_type string, consec_months int")
    paths = feeds.write_event_feeds(events, scratch_dir)
    found = {k: [r.tenancy_ref for r in feeds.read_feed(spark, p).orderBy("tenancy_ref").collect()]
             for k, p in paths.items()}
    assert found == {"monthly": [1], "weekly": [], "rejected": [2, 3]}


def test_features_from_feeds_equal_those_from_the_ledger(spark):
    base = data_dir("sf0.01")
    got = feeds.arrears_events_persons_info(spark, base)
    want = household_plans.event_household_features(spark, base)
    cols = [c for c in got.columns if c in want.columns]
    assert len(cols) >= 9
    key = lambda r: tuple(map(repr, r))
    assert sorted(map(tuple, got.select(cols).collect()), key=key) == sorted(
        map(tuple, want.select(cols).collect()), key=key)
    counts = {(r.tenancy_ref, r.event_date, r.indicator): r.head_count
              for r in household_plans.event_indicator_counts(spark, base).collect()}
    maps = {(r.tenancy_ref, r.event_date, k): v for r in got.collect() for k, v in (r.head_counts or {}).items()}
    assert maps == counts


def test_causes_cover_all_unmatched_events(spark):
    base = data_dir("sf0.01")
    rows = feeds.unmatched_event_causes(spark, base).collect()
    assert {r.cause for r in rows} == set(feeds.CAUSES) and len(rows) == len(feeds.CAUSES)
    assert sum(r.events for r in rows) == household_plans.events_without_residents(spark, base).count()


def test_event_features_job_writes_both_outputs(spark, scratch_dir):
    base = data_dir("sf0.01")
    out = os.path.join(scratch_dir, "events")
    unmatched = household_plans.event_features_job(spark, base, out)
    features = spark.read.option("header", "true").csv(os.path.join(out, "event_features"))
    side = spark.read.parquet(os.path.join(out, "events_without_residents"))
    assert features.count() == ledger_plans.arrears_streaks(spark, base).count()
    assert side.count() == unmatched.count()
