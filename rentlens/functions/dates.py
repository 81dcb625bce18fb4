"""Date and age expressions for residence intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
ADULT_AGE = 18
OAP_AGE = 65


def move_in_date(spell_start: Column, tenancy_start: Column) -> Column:
    """The person's start when it is later than the tenancy's, else the tenancy's.

    A null tenancy start gives a null move-in (the row is later dropped);
    ``greatest`` would skip the null and keep the spell start instead.
    """
    return F.when(spell_start > tenancy_start, spell_start).otherwise(tenancy_start)


def move_out_date(spell_end: Column, tenancy_end: Column) -> Column:
    """The earlier of the person's and the tenancy's end, ignoring nulls."""
    return F.least(spell_end, tenancy_end)


def clamp_to_birth(move_in: Column, move_out: Column, dob: Column) -> Column:
    """Move a move-in date forward to a birth date that falls after it.

    A person born after moving in is taken to arrive at birth; one born after
    moving out as well never lived there, and the move-in becomes null.
    """
    return F.when(
        dob > move_in, F.when(dob > move_out, F.lit(None).cast("date")).otherwise(dob)
    ).otherwise(move_in)


def close_open_interval(end: Column, as_of: dt.date | str | None) -> Column:
    """Treat an open end as ``as_of``; with no ``as_of`` it stays open (null)."""
    if as_of is None:
        return end
    return F.coalesce(end, F.lit(as_of).cast("date"))


def strictly_within(day: Column, start: Column, end: Column) -> Column:
    """``start < day < end`` where a null end is unbounded."""
    return (start < day) & (end.isNull() | (day < end))


def age_at(day: Column, dob: Column) -> Column:
    """Age in years: whole days from birth divided by 365.25."""
    return F.datediff(day, dob) / F.lit(DAYS_PER_YEAR)


def is_child(age: Column, adult_age: int = ADULT_AGE) -> Column:
    return age < adult_age


def is_adult(age: Column, adult_age: int = ADULT_AGE) -> Column:
    return age >= adult_age


def is_oap(age: Column, oap_age: int = OAP_AGE) -> Column:
    """Pensioners are over ``oap_age`` and are counted as adults as well."""
    return age > oap_age
