"""Bounded samples of large tables without sorting or gathering them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_STEPS = 1 << 30


def hash_share(column: str, wanted: int, rows: int) -> Column:
    """True for about ``wanted`` of ``rows`` rows, chosen by a hash of a column.

    All rows are taken if there are no more than wanted.  The choice depends on the
    value alone, so equal values go together and a repeated task chooses alike.
    """
    if rows <= wanted:
        return F.lit(True)
    return F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(_STEPS)) < int(_STEPS * wanted / rows)
