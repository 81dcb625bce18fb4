"""The modelling table: one row per tenancy with 26 columns, and its split.

Every part (main tenant, latest successor flag, current property and its
attributes, benefit flag, arrears history) is reduced to one row per tenancy
or property by an aggregation with a total order, then joined on the key.
No window ranks rows, so a tenancy or property with many versions is reduced
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.operators.skeleton import accounts_with_history, rent_accounts

MODEL_CODES = (
    "disabled", "at_risk_indicator", "gender", "ethnic_origin", "language",
    "marital_status", "nationality", "oap", "sexual_orientation",
)

MODELLING_COLUMNS = (
    "tenancy_ref", "tenancy_type", "current_tenancy", "disabled", "at_risk_indicator",
    "gender", "ethnic_origin", "language", "marital_status", "nationality",
    "relationship", "has_garden", "n_beds", "had_hb", "oap", "successor_indicator",
    "sexual_orientation", "tenure", "housing_category", "letting_type", "total_months",
    "percentage_in_arrears", "max_consec_months", "longterm_arrears_num",
    "current_arrears_length", "last_arrears_status",
)

SUMMARY_MEASURES = (
    "total_months", "percentage_in_arrears", "max_consec_months",
    "longterm_arrears_num", "current_arrears_length",
)

# The element codes the model reads from the property attribute table.
BEDROOMS, HOUSING_CATEGORY, LETTING_TYPE, GARDEN = "BED", "HCAT", "LPT", "GDN"


def main_tenant(spells: DataFrame, parties: DataFrame, persons: DataFrame) -> DataFrame:
    """The tenancy's 'Y' spell with the lowest person_ref, its codes and relationship."""
    chosen = (
        spells.where(F.col("main_tenant_indicator") == "Y")
        .groupBy("tenancy_ref")
        .agg(F.min(F.struct("person_ref", "household_ref")).alias("m"))
        .select("tenancy_ref", F.col("m.person_ref").alias("person_ref"),
                F.col("m.household_ref").alias("household_ref"))
    )
    relationship = (
        persons.groupBy("person_ref", "household_ref")
        .agg(F.min(F.struct("hop_hou_refno", "relationship")).alias("r"))
        .select("person_ref", "household_ref", F.col("r.relationship").alias("relationship"))
    )
    return (
        chosen.join(parties.select("person_ref", *MODEL_CODES), "person_ref", "left")
        .join(relationship, ["person_ref", "household_ref"], "left")
        .select("tenancy_ref", *MODEL_CODES, "relationship")
    )


def _successor(instances: DataFrame) -> DataFrame:
    """Successor flag of the latest 'Y' instance (null start dates rank last)."""
    return (
        instances.where(F.col("main_tenant_indicator") == "Y")
        .groupBy("tenancy_ref")
        .agg(F.max(F.struct("start_date", "successor_indicator")).alias("s"))
        .select("tenancy_ref", F.col("s.successor_indicator").alias("successor_indicator"))
    )


def _current_property(holdings: DataFrame) -> DataFrame:
    """The holding with the latest start, then the lowest property_ref."""
    order = F.struct(
        F.col("start_date"),
        F.col("property_ref").isNotNull().alias("has_property"),
        (-F.col("property_ref")).alias("neg_property"),
        F.col("property_ref"),
    )
    return holdings.groupBy("tenancy_ref").agg(F.max(order).alias("h")).select(
        "tenancy_ref", F.col("h.property_ref").alias("property_ref")
    )


def _latest(code: str, value: str) -> Column:
    return F.max(F.when(F.col("element_code") == code, F.struct("start_date", value)))


def _property_features(elements: DataFrame) -> DataFrame:
    """Per property: latest BED, HCAT and LPT values and the garden flag."""
    wanted = [BEDROOMS, HOUSING_CATEGORY, LETTING_TYPE, GARDEN]
    return (
        elements.where(F.col("element_code").isin(wanted))
        .groupBy("property_ref")
        .agg(
            _latest(BEDROOMS, "element_numeric_value").alias("bed"),
            _latest(HOUSING_CATEGORY, "attribute_code").alias("hcat"),
            _latest(LETTING_TYPE, "attribute_code").alias("lpt"),
            F.max((F.col("element_code") == GARDEN).cast("int")).alias("has_garden"),
        )
        .select(
            "property_ref",
            F.col("bed.element_numeric_value").alias("n_beds"),
            F.col("hcat.attribute_code").alias("housing_category"),
            F.col("lpt.attribute_code").alias("letting_type"),
            "has_garden",
        )
    )


def _benefit_flag(accounts: DataFrame, hb: DataFrame) -> DataFrame:
    """Tenancies with a rent account that has benefit history."""
    return (
        rent_accounts(accounts)
        .select("tenancy_ref", "account_number")
        .join(accounts_with_history(hb), "account_number", "left_semi")
        .select("tenancy_ref")
        .distinct()
        .withColumn("had_hb", F.lit(1))
    )


def modelling_table(tables: dict[str, DataFrame], summary: DataFrame) -> DataFrame:
    """One row per tenancy present in both ``tenancies`` and the arrears summary."""
    tenancies = tables["tenancies"].select(
        "tenancy_ref",
        F.when(F.col("actual_end_date").isNull(), "Y").otherwise("N").alias("current_tenancy"),
        "tenure",
    )
    base = tenancies.join(
        summary.select("tenancy_ref", "tenancy_type", *SUMMARY_MEASURES, "last_arrears_status"),
        "tenancy_ref",
        "inner",
    )
    prop = _current_property(tables["tenancy_holdings"]).join(
        _property_features(tables["property_elements"]), "property_ref", "left"
    )
    out = (
        base.join(main_tenant(tables["tenant_spells"], tables["parties"],
                               tables["household_persons"]), "tenancy_ref", "left")
        .join(_successor(tables["tenancy_instances"]), "tenancy_ref", "left")
        .join(prop, "tenancy_ref", "left")
        .join(_benefit_flag(tables["revenue_accounts"], tables["hb_history"]), "tenancy_ref", "left")
    )
    casts = {m: F.col(m).cast("double") for m in SUMMARY_MEASURES}
    casts["has_garden"] = F.coalesce(F.col("has_garden"), F.lit(0)).cast("int")
    casts["had_hb"] = F.coalesce(F.col("had_hb"), F.lit(0)).cast("int")
    casts["last_arrears_status"] = F.col("last_arrears_status").cast("int")
    return out.select(*[casts.get(c, F.col(c)).alias(c) for c in MODELLING_COLUMNS])


def hash_fraction(key: Column, salt: str) -> Column:
    """First 8 hex digits of md5('<salt>:<key>') as an integer over 2^32.

    Depends only on the key, so assignments do not move with partitioning,
    row order or re-runs after a lost executor.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def train_test_assignment(keys: DataFrame, key: str = "tenancy_ref", seed: int = 1234,
                          test_share: float = 0.3) -> DataFrame:
    """Seeded, order-independent assignment of each key to train or test."""
    u = hash_fraction(F.col(key), str(seed))
    return keys.select(key, u.alias("u")).withColumn("is_test", F.col("u") < test_share)


def fold_of(key: Column, k: int, seed: int = 1234) -> Column:
    """Cross-validation fold 1..k by a hash salted apart from the split."""
    u = hash_fraction(key, f"fold-{seed}")
    return (F.floor(u * k) + 1).cast("int")
