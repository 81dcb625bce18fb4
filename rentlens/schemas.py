"""Declared schemas of the housing extracts and the rent ledger.

Every reader applies these, so a column that arrives with a different type
fails loudly instead of flowing on with an inferred one.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_D = T.DateType()
_S = T.StringType()
_F = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "tenancies": _schema(
        ("tenancy_ref", _L), ("tenure", _S), ("status", _S),
        ("start_date", _D), ("ended_date", _D), ("actual_end_date", _D),
    ),
    "tenancy_instances": _schema(
        ("tenancy_ref", _L), ("household_ref", _L), ("start_date", _D),
        ("successor_indicator", _S), ("end_date", _D),
        ("termination_reason", _S), ("main_tenant_indicator", _S),
    ),
    "household_persons": _schema(
        ("household_ref", _L), ("person_ref", _L), ("hop_hou_refno", _L),
        ("relationship", _S),
    ),
    "parties": _schema(
        ("person_ref", _L), ("date_of_birth", _D), ("language", _S),
        ("gender", _S), ("nationality", _S), ("disabled", _S), ("oap", _S),
        ("marital_status", _S), ("ethnic_origin", _S),
        ("at_risk_indicator", _S), ("sexual_orientation", _S),
    ),
    "tenant_spells": _schema(
        ("tenancy_ref", _L), ("household_ref", _L),
        ("main_tenant_indicator", _S), ("tcy_act_start_date", _D),
        ("tcy_act_end_date", _D), ("hop_start_date", _D),
        ("hop_end_date", _D), ("person_ref", _L),
    ),
    "revenue_accounts": _schema(
        ("account_number", _L), ("tenancy_ref", _L),
        ("account_start_date", _D), ("account_type", _S),
    ),
    "hb_history": _schema(
        ("account_number", _L), ("claim_start_date", _D),
        ("claim_end_date", _D), ("weekly_benefit", _F),
    ),
    "tenancy_holdings": _schema(
        ("tenancy_ref", _L), ("property_ref", _L), ("start_date", _D),
        ("end_date", _D), ("account_number", _L),
    ),
    "address_usages": _schema(
        ("property_ref", _L), ("address_refno", _L), ("usage_type", _S),
    ),
    "addresses": _schema(
        ("address_refno", _L), ("address_line", _S), ("postcode", _S),
    ),
    "property_elements": _schema(
        ("property_ref", _L), ("element_code", _S), ("attribute_code", _S),
        ("element_numeric_value", _F), ("start_date", _D),
        ("element_end_date", _D),
    ),
    "rent_ledger": _schema(
        ("entry_id", _L), ("tenancy_ref", _L), ("account_number", _L),
        ("tenancy_type", _S), ("period_start", _D), ("arrears_amount", _F),
        ("posted_at", T.TimestampNTZType()),
    ),
}

BASE_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)
