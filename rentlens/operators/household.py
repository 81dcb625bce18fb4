"""Household membership: clean residence intervals and who lived where, when.

Spells (person in tenancy, with dates) are cleaned into move-in and move-out
dates, joined to demographics, and gated so that a tenancy with any member of
unknown age is left out entirely.  Point-in-time questions ("who lived here on
the day this arrears streak began?") are equi-joins on the tenancy with a
strict date-range condition, never a scan of all members per event.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions import dates as D

PARTY_CODES = (
    "language", "gender", "nationality", "disabled", "oap", "marital_status",
    "ethnic_origin", "at_risk_indicator", "sexual_orientation",
)

MEMBERSHIP_COLUMNS = (
    "tenancy_ref", "household_ref", "main_tenant_indicator", "move_in_date",
    "move_out_date", "person_ref", "date_of_birth", *PARTY_CODES,
)


def valid_spell_condition() -> Column:
    """A person's start is known and strictly before the tenancy's actual end."""
    start = F.col("hop_start_date")
    end = F.col("tcy_act_end_date")
    return start.isNotNull() & (end.isNull() | (start < end))


def exclude_keys(df: DataFrame, col: str, keys: Iterable[int]) -> DataFrame:
    """Drop rows whose key is in ``keys`` (SQL ``NOT IN``: null keys go too)."""
    keys = list(keys)
    if not keys:
        return df
    return df.where(~F.col(col).isin(keys))


def valid_spells(spells: DataFrame, excluded_persons: Iterable[int] = ()) -> DataFrame:
    """Spells whose person moved in before the tenancy ended.

    A start equal to the tenancy end and a null start are both dropped.
    Repeated rows stay repeated.
    """
    return exclude_keys(spells.where(valid_spell_condition()), "person_ref", excluded_persons)


def _with_interval(spells: DataFrame) -> DataFrame:
    return spells.select(
        "tenancy_ref",
        "household_ref",
        "main_tenant_indicator",
        D.move_in_date(F.col("hop_start_date"), F.col("tcy_act_start_date")).alias("move_in_date"),
        D.move_out_date(F.col("hop_end_date"), F.col("tcy_act_end_date")).alias("move_out_date"),
        "person_ref",
    )


def household_membership(
    spells: DataFrame, parties: DataFrame, excluded_persons: Iterable[int] = ()
) -> DataFrame:
    """Cleaned residence intervals of each person in each tenancy, with demographics.

    Steps, in order: keep valid spells; derive move-in and move-out; join the
    person's demographics (people unknown to ``parties`` drop out); drop every
    tenancy where any joined member lacks a birth date; move a move-in forward
    to a later birth date (null when born after moving out); drop rows with no
    move-in.  The birth-date gate looks at all rows of a tenancy at once; a tenancy
    has few spells, and this way both tables are read once.
    """
    joined = _with_interval(valid_spells(spells, excluded_persons)).join(
        parties, "person_ref", "inner"
    )
    undated = F.count_if(F.col("date_of_birth").isNull()).over(Window.partitionBy("tenancy_ref"))
    gated = joined.withColumn("undated", undated).where("undated = 0 or tenancy_ref is null")
    clamped = gated.withColumn(
        "move_in_date",
        D.clamp_to_birth(F.col("move_in_date"), F.col("move_out_date"), F.col("date_of_birth")),
    )
    return clamped.where(F.col("move_in_date").isNotNull()).select(*MEMBERSHIP_COLUMNS)


def membership_cleaning_counts(
    spells: DataFrame, parties: DataFrame, excluded_persons: Iterable[int] = ()
) -> DataFrame:
    """Rows and tenancies left after each stage of :func:`household_membership`.

    One pass: every spell row is tagged with the stages it survives, the tags
    are summed per tenancy (map-side combined), and the per-tenancy sums are
    folded into the five stage totals.  The birth-date gate is a per-tenancy
    property, so it applies at the second level.
    """
    excluded = list(excluded_persons)
    valid = valid_spell_condition()
    if excluded:
        valid = valid & ~F.col("person_ref").isin(excluded)
    dob = parties.select("person_ref", "date_of_birth", F.lit(True).alias("_party"))
    tagged = (
        spells.withColumn("_valid", F.coalesce(valid, F.lit(False)))
        .join(dob, "person_ref", "left")
        .select(
            "tenancy_ref",
            F.col("_valid"),
            (F.col("_valid") & F.col("_party").isNotNull()).alias("_joined"),
            F.col("date_of_birth"),
            D.clamp_to_birth(
                D.move_in_date(F.col("hop_start_date"), F.col("tcy_act_start_date")),
                D.move_out_date(F.col("hop_end_date"), F.col("tcy_act_end_date")),
                F.col("date_of_birth"),
            ).alias("_move_in"),
        )
    )
    per_tenancy = tagged.groupBy("tenancy_ref").agg(
        F.count(F.lit(1)).alias("spells"),
        F.count_if("_valid").alias("valid_start"),
        F.count_if("_joined").alias("joined"),
        F.count_if(F.col("_joined") & F.col("date_of_birth").isNull()).alias("missing"),
        F.count_if(F.col("_joined") & F.col("_move_in").isNotNull()).alias("dated"),
    )
    gate_ok = F.col("missing") == 0
    stages = per_tenancy.select(
        "spells",
        "valid_start",
        "joined",
        F.when(gate_ok, F.col("joined")).otherwise(0).alias("birth_date_gate"),
        F.when(gate_ok, F.col("dated")).otherwise(0).alias("final"),
    )
    names = ["spells", "valid_start", "joined", "birth_date_gate", "final"]
    totals = stages.agg(
        *[F.sum(n).cast("bigint").alias(f"{n}__rows") for n in names],
        *[F.count_if(F.col(n) > 0).alias(f"{n}__tenancies") for n in names],
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("stage"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"{n}__rows").alias("rows"),
                    F.col(f"{n}__tenancies").alias("tenancies"),
                )
                for i, n in enumerate(names)
            ]
        )
    )
    return totals.select(stacked)


def tenancies_complete_birth_dates(
    spells: DataFrame, parties: DataFrame, excluded_persons: Iterable[int] = ()
) -> DataFrame:
    """Which tenancies pass the birth-date gate, with their member counts."""
    joined = valid_spells(spells, excluded_persons).join(
        parties.select("person_ref", "date_of_birth"), "person_ref", "inner"
    )
    return (
        joined.groupBy("tenancy_ref")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count_if(F.col("date_of_birth").isNull()).alias("missing_birth_dates"),
        )
        .withColumn("kept", F.col("missing_birth_dates") == 0)
    )


def spell_date_anomalies(
    spells: DataFrame, parties: DataFrame, future_after: dt.date | str = "2020-01-01"
) -> DataFrame:
    """Spell rows with suspicious dates, counted by kind (a row may have several)."""
    start = F.col("hop_start_date")
    kinds = {
        "null_start": start.isNull(),
        "start_on_or_after_tenancy_end": start >= F.col("tcy_act_end_date"),
        "future_start": start > F.lit(future_after).cast("date"),
        "start_before_tenancy": start < F.col("tcy_act_start_date"),
        "end_before_start": F.col("hop_end_date") < start,
        "born_after_start": F.col("date_of_birth") > start,
    }
    tagged = spells.join(
        parties.select("person_ref", "date_of_birth"), "person_ref", "left"
    )
    per_tenancy = tagged.groupBy("tenancy_ref").agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(k) for k, c in kinds.items()]
    )
    totals = per_tenancy.agg(
        *[F.sum(k).alias(f"{k}__rows") for k in kinds],
        *[F.count_if(F.col(k) > 0).alias(f"{k}__tenancies") for k in kinds],
    )
    return totals.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("kind"),
                        F.coalesce(F.col(f"{k}__rows"), F.lit(0)).cast("bigint").alias("rows"),
                        F.col(f"{k}__tenancies").alias("tenancies"),
                    )
                    for k in kinds
                ]
            )
        )
    )


# ---------------------------------------------------------------------------
# Point-in-time residents
# ---------------------------------------------------------------------------

def _resident_condition(
    events: DataFrame, members: DataFrame, date_col: str, as_of
) -> Column:
    move_out = D.close_open_interval(members["move_out_date"], as_of)
    return (events["tenancy_ref"] == members["tenancy_ref"]) & D.strictly_within(
        events[date_col], members["move_in_date"], move_out
    )


def _choose_person_row() -> Column:
    """Earliest move-in wins; on ties a main-tenant ('Y') row comes first, then
    any other recorded flag before a missing one, so the choice is the same
    whatever order the rows arrive in."""
    return F.min(
        F.struct(
            F.col("move_in_date"),
            F.when(F.col("main_tenant_indicator") == "Y", 0).otherwise(1).alias("not_main"),
            F.col("main_tenant_indicator").isNull().alias("flag_missing"),
            F.col("main_tenant_indicator"),
            F.col("date_of_birth"),
            *[F.col(c) for c in PARTY_CODES],
        )
    )


def event_resident_rows(
    events: DataFrame,
    members: DataFrame,
    as_of: dt.date | str | None = None,
    keep_unmatched: bool = True,
) -> DataFrame:
    """Events joined to the people living in the tenancy on the event date.

    One row per event and resident person (the person's chosen row), plus, with
    ``keep_unmatched``, one row with null person columns for each event that
    has no resident.  The join is an equi-join on ``tenancy_ref`` with the
    strict interval as a residual condition, so Spark plans a sort-merge (or
    broadcast) join per tenancy rather than a nested loop; every later
    aggregation is keyed by the tenancy and reuses that partitioning.
    """
    ev = events.alias("e")
    mem = members.select(
        "tenancy_ref", "person_ref", "main_tenant_indicator", "move_in_date",
        "move_out_date", "date_of_birth", *PARTY_CODES,
    ).alias("m")
    how = "left" if keep_unmatched else "inner"
    joined = ev.join(mem, _resident_condition(ev, mem, "event_date", as_of), how)
    event_cols = [F.col(f"e.{c}").alias(c) for c in events.columns]
    flat = joined.select(
        *event_cols,
        F.col("m.person_ref").alias("person_ref"),
        *[F.col(f"m.{c}").alias(c) for c in (
            "main_tenant_indicator", "move_in_date", "date_of_birth", *PARTY_CODES)],
    )
    keys = [c for c in events.columns]
    chosen = flat.groupBy(*keys, "person_ref").agg(_choose_person_row().alias("p"))
    age = D.age_at(F.col("event_date"), F.col("p.date_of_birth"))
    return chosen.select(
        *keys,
        "person_ref",
        F.col("p.main_tenant_indicator").alias("main_tenant_indicator"),
        F.col("p.date_of_birth").alias("date_of_birth"),
        *[F.col(f"p.{c}").alias(c) for c in PARTY_CODES],
        age.alias("age"),
    )


def residents_at_event(
    events: DataFrame, members: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """The people living in the tenancy on each event date, with age and band."""
    rows = event_resident_rows(
        events.select("tenancy_ref", "event_date"), members, as_of, keep_unmatched=False
    )
    return rows.select(
        "tenancy_ref",
        "event_date",
        "person_ref",
        "main_tenant_indicator",
        "date_of_birth",
        "age",
        D.is_child(F.col("age")).alias("is_child"),
        D.is_adult(F.col("age")).alias("is_adult"),
        D.is_oap(F.col("age")).alias("is_oap"),
    )


def _composition_aggs() -> list[Column]:
    age = F.col("age")
    present = F.col("person_ref").isNotNull()
    is_main = F.col("main_tenant_indicator") == "Y"
    return [
        F.count("person_ref").alias("num_people"),
        F.count_if(present & D.is_child(age)).alias("num_children"),
        F.count_if(present & D.is_adult(age)).alias("num_adults"),
        F.count_if(present & D.is_oap(age)).alias("num_oaps"),
        F.avg(F.when(D.is_adult(age), age)).alias("avg_adult_age"),
        F.max_by(F.when(is_main, age), F.when(is_main, F.col("person_ref"))).alias("main_ten_age"),
        F.count_if(present & is_main).alias("main_tenants"),
    ]


def _null_when_empty(col: str) -> Column:
    return F.when(F.col("num_people") > 0, F.col(col)).alias(col)


def event_household_features(
    events: DataFrame, members: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Describe the household on each event date.

    Children are under 18, adults 18 or over, pensioners over 65 and adults
    too.  ``main_ten_age`` is the age of the resident flagged exactly 'Y' (the
    highest person_ref when several are).  An event with no resident keeps its
    row with all five features null.
    """
    rows = event_resident_rows(events, members, as_of, keep_unmatched=True)
    feats = rows.groupBy(*events.columns).agg(*_composition_aggs())
    return feats.select(
        *events.columns,
        _null_when_empty("num_children"),
        _null_when_empty("num_adults"),
        _null_when_empty("num_oaps"),
        F.col("avg_adult_age"),
        F.col("main_ten_age"),
    )


def events_without_residents(
    events: DataFrame, members: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Events on whose date nobody is recorded as living in the tenancy."""
    ev = events.alias("e")
    mem = members.select("tenancy_ref", "move_in_date", "move_out_date").alias("m")
    return (
        ev.join(mem, _resident_condition(ev, mem, "event_date", as_of), "left_anti")
        .select(*[F.col(c) for c in events.columns])
        .withColumn("num_people", F.lit(0).cast("bigint"))
    )


def event_main_tenant_conflicts(
    events: DataFrame, members: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Events whose residents include no main tenant or more than one."""
    rows = event_resident_rows(
        events.select("tenancy_ref", "event_date"), members, as_of, keep_unmatched=False
    )
    return (
        rows.groupBy("tenancy_ref", "event_date")
        .agg(
            F.count(F.lit(1)).alias("residents"),
            F.count_if(F.col("main_tenant_indicator") == "Y").alias("main_tenants"),
        )
        .where(F.col("main_tenants") != 1)
    )


def household_composition_at(members: DataFrame, on_date: dt.date | str) -> DataFrame:
    """Household composition of every tenancy on one date.

    Every tenancy of ``members`` gets a row; one with nobody resident on the
    date has ``num_people`` 0 and null features.
    """
    day = F.lit(on_date).cast("date")
    resident = D.strictly_within(day, F.col("move_in_date"), F.col("move_out_date"))
    # People away on that day stay as one nameless group, so every tenancy keeps a row.
    here = F.col("person_ref").isNotNull()
    chosen = (
        members.withColumn("person_ref", F.when(resident, F.col("person_ref")))
        .groupBy("tenancy_ref", "person_ref")
        .agg(_choose_person_row().alias("p"))
        .select(
            "tenancy_ref",
            "person_ref",
            F.when(here, F.col("p.main_tenant_indicator")).alias("main_tenant_indicator"),
            F.when(here, D.age_at(day, F.col("p.date_of_birth"))).alias("age"),
        )
    )
    return chosen.groupBy("tenancy_ref").agg(*_composition_aggs()).select(
        "tenancy_ref",
        "num_people",
        *[_null_when_empty(c) for c in ("num_children", "num_adults", "num_oaps")],
        "avg_adult_age",
        "main_ten_age",
    )


def preview_rows(members: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` membership rows in a fixed order, ranked 1 to n.

    ``orderBy(...).limit(n)`` plans as a top-k (each partition keeps its best
    n), so the table is never fully sorted.
    """
    lead = ["tenancy_ref", "person_ref", "move_in_date"]
    order = [F.col(c).asc_nulls_first() for c in lead] + [
        F.col(c).asc_nulls_first() for c in members.columns if c not in lead
    ]
    top = members.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "tenancy_ref", "person_ref", "move_in_date", "move_out_date",
        "main_tenant_indicator", "date_of_birth",
    )


# ---------------------------------------------------------------------------
# Demographic indicators
# ---------------------------------------------------------------------------

def _with_disability(df: DataFrame) -> DataFrame:
    from rentlens.functions.codes import disability_status

    return df.withColumn(
        "disability", disability_status(F.col("disabled"), F.col("at_risk_indicator"))
    )


def fit_member_indicators(members: DataFrame):
    """Learn the household indicator vocabulary over all membership rows."""
    from rentlens.operators.encoding import fit_vocabulary, recode
    from rentlens.presets import household_rules

    rules = household_rules()
    return fit_vocabulary(recode(_with_disability(members), rules), rules)


def member_category_indicators(members: DataFrame, vocab=None) -> DataFrame:
    """One (person, indicator, 0/1) row per person of the membership table."""
    from rentlens.operators.encoding import long_indicators, recode

    vocab = vocab or fit_member_indicators(members)
    persons = members.select("person_ref", *PARTY_CODES).distinct()
    recoded = recode(_with_disability(persons), vocab.rules)
    return long_indicators(recoded, ["person_ref"], vocab)


def event_indicator_counts(
    events: DataFrame, members: DataFrame, as_of: dt.date | str | None = None, vocab=None
) -> DataFrame:
    """Head count of each indicator among each event's residents.

    The indicator columns are summed in one aggregation per event and only
    then unpivoted, so the shuffle carries one row per event, not one per
    resident and indicator.
    """
    from rentlens.operators.encoding import recode

    vocab = vocab or fit_member_indicators(members)
    rows = event_resident_rows(
        events.select("tenancy_ref", "event_date"), members, as_of, keep_unmatched=False
    )
    recoded = recode(_with_disability(rows), vocab.rules)
    names = [name for _, _, name in vocab.indicators()]
    # Names may differ in case alone, which column names can't.
    places = [f"i{k}" for k in range(len(names))]
    flags = recoded.select("tenancy_ref", "event_date", *vocab.indicator_columns()).toDF(
        "tenancy_ref", "event_date", *places)
    sums = flags.groupBy("tenancy_ref", "event_date").agg(*[F.sum(p).cast("bigint").alias(p) for p in places])
    return sums.select(
        "tenancy_ref",
        "event_date",
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("indicator"), F.col(p).alias("head_count"))
            for n, p in zip(names, places)
        ])),
    )
