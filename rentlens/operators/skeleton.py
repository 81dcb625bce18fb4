"""The wide tenancy table and its building blocks.

A tenancy instance is expanded to every person of its household, their
demographics, the tenancy's rent accounts (with a housing-benefit flag), the
tenancy record, its property holdings and addresses, and one column group per
property attribute.  Attribute versions are never reconciled with tenancy
dates, so rows multiply per version: that fan-out is part of the table's
definition and is kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.presets import (
    ATTRIBUTE_COLUMNS,
    ATTRIBUTE_CUTOFF,
    ATTRIBUTE_SPECS,
    GARDEN_CODE,
    AttributeSpec,
)

RENT_ACCOUNT_TYPE = "REN"

PARTY_COLUMNS = (
    "date_of_birth", "language", "gender", "nationality", "disabled", "oap",
    "marital_status", "ethnic_origin", "sexual_orientation", "at_risk_indicator",
)


def household_links(
    instances: DataFrame, persons: DataFrame, parties: DataFrame
) -> DataFrame:
    """Every tenancy instance expanded to each person of its household."""
    return (
        instances.select("tenancy_ref", "household_ref", "main_tenant_indicator")
        .join(persons.select("household_ref", "person_ref", "hop_hou_refno", "relationship"),
              "household_ref", "inner")
        .join(parties, "person_ref", "inner")
        .select(
            "tenancy_ref", "household_ref", "main_tenant_indicator", "person_ref",
            "hop_hou_refno", "relationship", "date_of_birth", "language", "gender",
            "nationality", "disabled", "oap", "marital_status", "ethnic_origin",
            "sexual_orientation", "at_risk_indicator",
        )
    )


def rent_accounts(accounts: DataFrame) -> DataFrame:
    """Rent accounts (type exactly 'REN') that belong to a tenancy."""
    return accounts.where(
        (F.col("account_type") == RENT_ACCOUNT_TYPE) & F.col("tenancy_ref").isNotNull()
    )


def accounts_with_history(hb: DataFrame) -> DataFrame:
    """Distinct account numbers present in the benefit history."""
    return hb.select("account_number").distinct()


def flag_exists(df: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """Add a 0/1 column telling whether ``df[key]`` occurs in ``keys``.

    ``keys`` must already be distinct, so the left join adds no rows.
    """
    marked = keys.select(F.col(key), F.lit(1).alias(name))
    return df.join(marked, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def rent_accounts_hb_flag(accounts: DataFrame, hb: DataFrame) -> DataFrame:
    """Each tenancy's rent accounts, flagged when benefit history exists."""
    return flag_exists(
        rent_accounts(accounts).select("account_number", "tenancy_ref", "account_start_date"),
        accounts_with_history(hb),
        "account_number",
        "had_hb",
    )


def accounts_with_benefit_history(accounts: DataFrame, hb: DataFrame) -> DataFrame:
    """Rent accounts with benefit history: number of history rows, first claim."""
    history = hb.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.min("claim_start_date").alias("first_claim_start"),
    )
    return rent_accounts(accounts).select("account_number").join(
        history, "account_number", "inner"
    )


def tenancy_postcodes(
    tenancies: DataFrame, holdings: DataFrame, usages: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Postcode of each tenancy's property via holdings and the address bridge."""
    return (
        tenancies.select("tenancy_ref")
        .join(
            holdings.select(
                "tenancy_ref", "property_ref",
                F.col("start_date").alias("holding_start_date"),
                F.col("end_date").alias("holding_end_date"),
            ),
            "tenancy_ref",
            "left",
        )
        .join(usages.select("property_ref", "address_refno", "usage_type"), "property_ref", "left")
        .join(addresses.select("address_refno", "postcode"), "address_refno", "left")
        .select(
            "tenancy_ref", "property_ref", "holding_start_date", "holding_end_date",
            "address_refno", "usage_type", "postcode",
        )
    )


def garden_rows(elements: DataFrame) -> DataFrame:
    """One row per garden element of a property (repeats kept)."""
    return elements.where(F.col("element_code") == GARDEN_CODE).select(
        "property_ref", F.lit(1).alias("has_garden")
    )


def garden_flag(holdings: DataFrame, elements: DataFrame) -> DataFrame:
    """Flag holdings whose property has a garden; one row per matching element."""
    return (
        holdings.select("tenancy_ref", "property_ref")
        .join(garden_rows(elements), "property_ref", "left")
        .select(
            "tenancy_ref", "property_ref",
            F.coalesce(F.col("has_garden"), F.lit(0)).alias("has_garden"),
        )
    )


def live_after(end: Column, cutoff: str = ATTRIBUTE_CUTOFF) -> Column:
    """Still valid after ``cutoff``: open, or ending strictly later."""
    return end.isNull() | (end > F.lit(cutoff).cast("date"))


def live_attribute_versions(elements: DataFrame, cutoff: str = ATTRIBUTE_CUTOFF) -> DataFrame:
    """Property element versions still valid after the cutoff date."""
    return elements.where(live_after(F.col("element_end_date"), cutoff))


def attribute_condition(spec: AttributeSpec, cutoff: str = ATTRIBUTE_CUTOFF) -> Column:
    cond = F.col("element_code") == spec.code
    if spec.cutoff:
        cond = cond & live_after(F.col("element_end_date"), cutoff)
    if spec.required_attribute is not None:
        cond = cond & (F.col("attribute_code") == spec.required_attribute)
    return cond


def _attribute_columns(spec: AttributeSpec) -> list[Column]:
    value = "element_numeric_value" if spec.numeric else "attribute_code"
    cols = [F.col(value).alias(spec.column)]
    if spec.dates_prefix:
        cols += [
            F.col("start_date").alias(f"{spec.dates_prefix}_start_date"),
            F.col("element_end_date").alias(f"{spec.dates_prefix}_end_date"),
        ]
    return cols


def attribute_versions(
    elements: DataFrame,
    specs: Iterable[AttributeSpec] = ATTRIBUTE_SPECS,
    cutoff: str = ATTRIBUTE_CUTOFF,
) -> DataFrame:
    """One row per property with an array of matching versions for each spec.

    The element table is read and grouped once, whatever the number of specs.  Garden
    elements are counted along the way.  A property has few elements, which bounds the
    arrays; repeated deliveries stay repeated.
    """
    groups = [
        F.collect_list(F.when(attribute_condition(s, cutoff), F.struct(*_attribute_columns(s)))).alias(f"_{s.column}")
        for s in specs
    ]
    return elements.groupBy("property_ref").agg(
        *groups, F.count_if(F.col("element_code") == GARDEN_CODE).alias("_gardens"))


def widen_versions(df: DataFrame, specs: Iterable[AttributeSpec] = ATTRIBUTE_SPECS) -> DataFrame:
    """Expand the arrays of :func:`attribute_versions` into column groups.

    Every version adds a row, exactly as a chain of SQL left joins would; the fan-out
    is part of the table's definition.
    """
    for spec in specs:
        held = f"_{spec.column}"
        names = [c for c in df.columns if c != held]
        df = df.select(*names, F.explode_outer(held).alias(held)).select(*names, f"{held}.*")
    return df


def property_attributes_wide(
    elements: DataFrame, cutoff: str = ATTRIBUTE_CUTOFF
) -> DataFrame:
    """Each property widened to one column group per attribute code.

    A property gets the product over codes of max(1, matching versions) rows.
    """
    versions = attribute_versions(elements, cutoff=cutoff)
    # A missing key joins nothing in SQL, so it has no versions.
    known = versions.select("property_ref", *[
        F.when(F.col("property_ref").isNotNull(), F.col(c)).alias(c) for c in versions.columns[1:]])
    return widen_versions(known).select("property_ref", *ATTRIBUTE_COLUMNS)


SKELETON_COLUMNS: tuple[str, ...] = (
    "tenancy_ref", "household_ref", "tci_start_date", "successor_indicator",
    "tci_end_date", "termination_reason", "main_tenant_indicator", "person_ref",
    "hop_hou_refno", "relationship", *PARTY_COLUMNS, "account_number",
    "account_start_date", "had_hb", "tenure", "tcy_status", "tcy_start_date",
    "tcy_ended_date", "tcy_actual_end_date", "property_ref", "start_date",
    "end_date", "tcy_account_number_check", "address_refno", "postcode",
    "has_garden", *ATTRIBUTE_COLUMNS,
)


def tenancy_skeleton(
    tables: dict[str, DataFrame],
    excluded_tenancies: Iterable[int] = (),
    cutoff: str = ATTRIBUTE_CUTOFF,
) -> DataFrame:
    """The wide tenancy table: instance x person x rent account x holding x
    address x every attribute version, for main-tenant instances.

    Inner joins (household, parties, rent accounts) come first and shrink the
    rows before the left joins fan them out.  The main-tenant and exclusion
    filters are written last, as in the table's definition, and Catalyst
    pushes them down to the instance scan.
    """
    instances = tables["tenancy_instances"].select(
        "tenancy_ref", "household_ref",
        F.col("start_date").alias("tci_start_date"), "successor_indicator",
        F.col("end_date").alias("tci_end_date"), "termination_reason",
        "main_tenant_indicator",
    )
    persons = tables["household_persons"].select(
        "household_ref", "person_ref", "hop_hou_refno", "relationship"
    )
    parties = tables["parties"].select("person_ref", *PARTY_COLUMNS)
    accounts = rent_accounts(tables["revenue_accounts"]).select(
        "tenancy_ref", "account_number", "account_start_date"
    )
    tenancies = tables["tenancies"].select(
        "tenancy_ref", "tenure", F.col("status").alias("tcy_status"),
        F.col("start_date").alias("tcy_start_date"),
        F.col("ended_date").alias("tcy_ended_date"),
        F.col("actual_end_date").alias("tcy_actual_end_date"),
    )
    holdings = tables["tenancy_holdings"].select(
        "tenancy_ref", "property_ref", "start_date", "end_date",
        F.col("account_number").alias("tcy_account_number_check"),
    )
    usages = tables["address_usages"].select("property_ref", "address_refno")
    addresses = tables["addresses"].select("address_refno", "postcode")
    elements = tables["property_elements"]

    # Side tables are brought to one row shape each before the wide rows exist, so
    # those only move for their own keys: household, person, tenancy, property.
    accounts = flag_exists(accounts, accounts_with_history(tables["hb_history"]), "account_number", "had_hb")
    places = usages.join(addresses, "address_refno", "left")
    properties = (
        holdings.join(places, "property_ref", "left")
        .join(attribute_versions(elements, cutoff=cutoff), "property_ref", "left")
    )
    wide = (
        instances.join(persons, "household_ref", "inner")
        .join(parties, "person_ref", "inner")
        .join(accounts, "tenancy_ref", "inner")
        .join(tenancies, "tenancy_ref", "left")
        .join(properties, "tenancy_ref", "left")
        .withColumn("has_garden", (F.coalesce("_gardens", F.lit(0)) > 0).cast("int"))
        # One row per garden element.
        .withColumn("_gardens", F.explode(F.sequence(F.lit(1).cast("long"), F.greatest("_gardens", F.lit(1)))))
        .drop("_gardens")
    )
    wide = widen_versions(wide)
    excluded = list(excluded_tenancies)
    keep = F.col("tenancy_ref").isNotNull() & (F.col("main_tenant_indicator") == "Y")
    if excluded:
        keep = keep & ~F.col("tenancy_ref").isin(excluded)
    return wide.where(keep).select(*SKELETON_COLUMNS)


def skeleton_row_multiplicity(tables: dict[str, DataFrame], cutoff: str = ATTRIBUTE_CUTOFF) -> DataFrame:
    """Rows per tenancy in the wide table and the distinct entities behind them.

    Rows are never built: a tenancy has the product of its matching people, accounts
    and records, times the sum over its holdings of their addresses and versions.
    """
    number = lambda c: F.greatest(F.coalesce(c, F.lit(0)), F.lit(1))
    people = (
        tables["tenancy_instances"]
        .where(F.col("tenancy_ref").isNotNull() & (F.col("main_tenant_indicator") == "Y"))
        .select("tenancy_ref", "household_ref")
        .join(tables["household_persons"].select("household_ref", "person_ref"), "household_ref")
        .join(tables["parties"].select("person_ref"), "person_ref")
        .groupBy("tenancy_ref").agg(F.count("*").alias("p"), F.count_distinct("person_ref").alias("persons"))
    )
    accounts = rent_accounts(tables["revenue_accounts"]).groupBy("tenancy_ref").agg(
        F.count("*").alias("a"), F.count_distinct("account_number").alias("accounts"))
    records = tables["tenancies"].groupBy("tenancy_ref").agg(F.count("*").alias("t"))
    addresses = tables["addresses"].groupBy("address_refno").agg(F.count("*").alias("n"))
    places = tables["address_usages"].join(addresses, "address_refno", "left").groupBy("property_ref").agg(
        F.sum(number(F.col("n"))).alias("u"))
    fan_out = number(F.count_if(F.col("element_code") == GARDEN_CODE))
    for spec in ATTRIBUTE_SPECS:
        fan_out = fan_out * number(F.count_if(attribute_condition(spec, cutoff)))
    versions = tables["property_elements"].groupBy("property_ref").agg(fan_out.alias("v"))
    holdings = (
        tables["tenancy_holdings"].select("tenancy_ref", "property_ref")
        .join(places, "property_ref", "left").join(versions, "property_ref", "left")
        .groupBy("tenancy_ref").agg(
            F.sum(number(F.col("u")) * number(F.col("v"))).alias("h"),
            F.count_distinct("property_ref").alias("properties"))
    )
    rows = F.col("p") * F.col("a") * number(F.col("t")) * number(F.col("h"))
    return (
        people.join(accounts, "tenancy_ref").join(records, "tenancy_ref", "left")
        .join(holdings, "tenancy_ref", "left")
        .select("tenancy_ref", rows.alias("rows"), "persons", "accounts",
                F.coalesce("properties", F.lit(0)).cast("long").alias("properties"))
        .withColumn("one_row_per_person", F.col("rows") == F.col("persons"))
    )
