"""Recoding of demographic and property codes.  Comparisons are exact:
case, padding and accents are significant, as in the source system."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_DISCLOSED = "ND"


def disability_status(disabled: Column, at_risk: Column) -> Column:
    """'ND' if either flag is missing, else 'Y' if either is 'Y', 'N' if both
    are 'N', else '0' (other codes such as 'U')."""
    return (
        F.when(disabled.isNull() | at_risk.isNull(), F.lit(NOT_DISCLOSED))
        .when((disabled == "Y") | (at_risk == "Y"), F.lit("Y"))
        .when((disabled == "N") & (at_risk == "N"), F.lit("N"))
        .otherwise(F.lit("0"))
    )


def disability_flag(disabled: Column, at_risk: Column) -> Column:
    """1 if either flag is exactly 'Y', else 0 (missing counts as no)."""
    return F.when((disabled == "Y") | (at_risk == "Y"), 1).otherwise(0)


def bucket_keep_null(col: Column, keep: Iterable[str], other: str) -> Column:
    """Keep listed codes, collapse every other non-null code, keep nulls."""
    return F.when(col.isin(list(keep)), col).when(col.isNotNull(), F.lit(other))


def bucket_keep_token(col: Column, keep: Iterable[str], other: str,
                      token: str = NOT_DISCLOSED) -> Column:
    """Keep listed codes and the not-disclosed token; everything else is ``other``."""
    return F.when(col.isin([*keep, token]), col).otherwise(F.lit(other))


def disclosure_flag(col: Column, token: str = NOT_DISCLOSED) -> Column:
    """The not-disclosed token stays; any other value becomes 'D'."""
    return bucket_keep_token(col, [], "D", token)


_NAME_JUNK = re.compile(r"[^A-Za-z0-9_]")


def sanitize_name(name: str) -> str:
    """Delete every character that is not an ASCII letter, digit or underscore."""
    return _NAME_JUNK.sub("", name)
