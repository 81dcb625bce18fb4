"""Small hand-worked cases for the null, boundary and ordering rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentlens.functions import codes as C
from rentlens.functions.dates import close_open_interval
from rentlens.operators import household as H
from rentlens.operators import ledger as L
from rentlens.schemas import TABLE_SCHEMAS

D = dt.date


@pytest.fixture
def household(spark):
    # rows made up for the test:
    # (tenancy, person, main, tenancy start, tenancy end, spell start, spell end, born)
    rows = [
        (1, 1, "Y", D(2010, 1, 1), None, D(2009, 6, 1), None, D(1980, 1, 1)),
        (1, 2, "N", D(2010, 1, 1), None, D(2010, 1, 1), None, D(2010, 3, 1)),
        (1, 3, "N", D(2010, 1, 1), None, D(2012, 1, 1), D(2016, 1, 1), D(1940, 1, 1)),
        (1, 4, "N", D(2010, 1, 1), None, D(2010, 1, 1), D(2011, 1, 1), D(2013, 1, 1)),
        (2, 5, "Y", D(2010, 1, 1), D(2014, 1, 1), D(2010, 1, 1), D(2015, 1, 1), D(1990, 1, 1)),
        (2, 6, "N", D(2010, 1, 1), D(2014, 1, 1), D(2014, 1, 1), None, None),
        (3, 7, "Y", D(2010, 1, 1), None, D(2010, 1, 1), None, None),
        (3, 8, "N", D(2010, 1, 1), None, D(2010, 1, 1), None, D(1980, 1, 1)),
        (4, 9, "Y", None, None, D(2010, 1, 1), None, D(1980, 1, 1)),
        (5, 10, "Y", D(2010, 1, 1), None, None, None, D(1980, 1, 1)),
        (6, 11, "N", D(2010, 1, 1), None, D(2010, 1, 1), None, D(2005, 1, 1)),
    ]
    spells = spark.createDataFrame(
        [(t, t, m, ts, te, ss, se, p) for t, p, m, ts, te, ss, se, _ in rows],
        TABLE_SCHEMAS["tenant_spells"],
    )
    parties = spark.createDataFrame(
        [(p, born) + (None,) * 9 for _, p, *_, born in rows], TABLE_SCHEMAS["parties"]
    )
    return spells, parties


def test_membership_dates(household):
    spells, parties = household
    got = {r["person_ref"]: (r["move_in_date"], r["move_out_date"])
           for r in H.household_membership(spells, parties).collect()}
    assert got == {
        1: (D(2010, 1, 1), None),
        2: (D(2010, 3, 1), None),
        3: (D(2012, 1, 1), D(2016, 1, 1)),
        5: (D(2010, 1, 1), D(2014, 1, 1)),
        11: (D(2010, 1, 1), None),
    }


def test_repeated_spell_rows_stay_repeated(spark, household):
    spells, parties = household
    doubled = spells.unionByName(spells.where(F.col("person_ref") == 1))
    rows = H.household_membership(doubled, parties).where(F.col("person_ref") == 1).count()
    assert rows == 2


def test_event_features(spark, household):
    spells, parties = household
    members = H.household_membership(spells, parties)
    events = spark.createDataFrame(
        [(1, D(2015, 6, 1), 6), (6, D(2015, 6, 1), None), (2, D(2014, 1, 1), 5),
         (2, D(2010, 1, 1), 1), (3, D(2015, 6, 1), 7)],
        "tenancy_ref bigint, event_date date, consec_months int",
    )
    got = {(r["tenancy_ref"], r["event_date"]): r
           for r in H.event_household_features(events, members).collect()}
    e1 = got[(1, D(2015, 6, 1))]
    assert (e1["num_children"], e1["num_adults"], e1["num_oaps"]) == (1, 2, 1)
    assert e1["avg_adult_age"] == pytest.approx(55.4141, abs=1e-4)
    assert e1["main_ten_age"] == pytest.approx(35.4141, abs=1e-4)
    e6 = got[(6, D(2015, 6, 1))]
    assert (e6["num_children"], e6["num_adults"], e6["num_oaps"]) == (1, 0, 0)
    assert e6["avg_adult_age"] is None and e6["main_ten_age"] is None
    for key in [(2, D(2014, 1, 1)), (2, D(2010, 1, 1)), (3, D(2015, 6, 1))]:
        r = got[key]
        assert all(r[c] is None for c in ("num_children", "num_adults", "num_oaps",
                                          "avg_adult_age", "main_ten_age"))
    unmatched = {(r["tenancy_ref"], r["event_date"])
                 for r in H.events_without_residents(events, members).collect()}
    assert unmatched == {(2, D(2014, 1, 1)), (2, D(2010, 1, 1)), (3, D(2015, 6, 1))}


def test_age_band_limits(spark):
    members = spark.createDataFrame(
        [(1, 1, "Y", D(2000, 1, 1), None, D(2000, 1, 1)),
         (1, 2, "N", D(2000, 1, 1), None, D(2000, 1, 1))],
        "tenancy_ref bigint, person_ref bigint, main_tenant_indicator string, "
        "move_in_date date, move_out_date date, date_of_birth date",
    )
    for c in H.PARTY_CODES:
        members = members.withColumn(c, F.lit(None).cast("string"))
    born = D(2000, 1, 1)
    events = spark.createDataFrame(
        [(1, born + dt.timedelta(days=d)) for d in (6574, 6575, 23741, 23742)],
        "tenancy_ref bigint, event_date date",
    )
    got = {(r["event_date"] - born).days: r
           for r in H.residents_at_event(events, members).where("person_ref = 1").collect()}
    assert got[6574]["is_child"] and not got[6574]["is_adult"]
    assert got[6575]["is_adult"] and not got[6575]["is_child"]
    assert not got[23741]["is_oap"] and got[23742]["is_oap"] and got[23742]["is_adult"]


def test_streak_example(spark):
    flags = [0, 1, 1, 0, 1, 1, 1, 1, 1, 1]
    status = spark.createDataFrame(
        [(7, D(2015, i + 1, 1), "monthly", 1.0 if f else 0.0, f, 1) for i, f in enumerate(flags)],
        "tenancy_ref bigint, month date, tenancy_type string, last_balance double, "
        "in_arrears int, periods bigint",
    )
    streaks = sorted((r["event_date"], r["consec_months"], r["long_term_indicator"])
                     for r in L.arrears_streaks(status).collect())
    assert streaks == [(D(2015, 2, 1), 2, 0), (D(2015, 5, 1), 6, 1)]
    s = L.tenancy_arrears_summary(status).first()
    assert (s["total_months"], s["percentage_in_arrears"], s["max_consec_months"],
            s["longterm_arrears_num"], s["current_arrears_length"],
            s["last_arrears_status"]) == (10, 80.0, 6, 1, 6, 1)


def test_missing_month_breaks_a_streak(spark):
    months = [D(2015, 1, 1), D(2015, 2, 1), D(2015, 4, 1)]
    status = spark.createDataFrame(
        [(7, m, "weekly", 5.0, 1, 4) for m in months],
        "tenancy_ref bigint, month date, tenancy_type string, last_balance double, "
        "in_arrears int, periods bigint",
    )
    streaks = sorted((r["event_date"], r["consec_months"])
                     for r in L.arrears_streaks(status).collect())
    assert streaks == [(D(2015, 1, 1), 2), (D(2015, 4, 1), 1)]


def test_late_correction_wins_in_any_order(spark):
    ts = dt.datetime
    rows = [
        (1, 9, 100, "weekly", D(2015, 1, 5), 10.0, ts(2015, 1, 6)),
        (2, 9, 100, "weekly", D(2015, 1, 5), -3.0, ts(2016, 2, 1)),  # correction
        (2, 9, 100, "weekly", D(2015, 1, 5), -3.0, ts(2016, 2, 1)),  # re-delivered
        (3, 9, 100, "weekly", D(2015, 1, 5), None, ts(2017, 1, 1)),  # null amount
    ]
    ledger = spark.createDataFrame(rows, TABLE_SCHEMAS["rent_ledger"])
    for df in (ledger, ledger.orderBy(F.desc("entry_id"))):
        r = L.effective_ledger(df).first()
        assert (r["entry_id"], r["arrears_amount"], r["postings"]) == (2, -3.0, 2)


def test_disability_recoding(spark):
    df = spark.createDataFrame(
        [("Y", "N"), ("N", "N"), ("Y", None), (None, None), ("N", "U")], "d string, a string"
    )
    got = df.select(C.disability_status(F.col("d"), F.col("a")).alias("s"),
                    C.disability_flag(F.col("d"), F.col("a")).alias("f")).collect()
    assert [(r["s"], r["f"]) for r in got] == [("Y", 1), ("N", 0), ("ND", 1), ("ND", 0), ("0", 0)]


def test_excluded_keys_take_missing_ones_along(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (2,), (3,)], "person_ref int")
    left = lambda keys: [r.person_ref for r in H.exclude_keys(df, "person_ref", keys).collect()]
    assert left([2, 9]) == [1, 3]
    assert left([]) == [1, 2, None, 2, 3]


def test_open_interval_closes_on_a_given_day(spark):
    df = spark.createDataFrame([(D(2015, 1, 1),), (None,)], "end date")
    closed = lambda day: [r[0] for r in df.select(close_open_interval(F.col("end"), day)).collect()]
    assert closed(D(2018, 5, 1)) == closed("2018-05-01") == [D(2015, 1, 1), D(2018, 5, 1)]
    assert closed(None) == [D(2015, 1, 1), None]


def test_disclosure_flag_keeps_the_token_only(spark):
    df = spark.createDataFrame([("ND",), ("BRIT",), ("",)], "code string")
    assert [r[0] for r in df.select(C.disclosure_flag(F.col("code"))).collect()] == ["ND", "D", "D"]
