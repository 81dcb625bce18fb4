"""Housing rules kept as data: property attribute specs and recoding presets."""

from __future__ import annotations

from dataclasses import dataclass

# Element codes of the property attribute table and how each becomes columns
# of the wide tenancy table: (code, output column, value source, apply the
# live-after-cutoff rule, required attribute code, prefix of the copied
# start/end date columns or None).
ATTRIBUTE_CUTOFF = "2011-01-01"


@dataclass(frozen=True)
class AttributeSpec:
    code: str
    column: str
    numeric: bool
    cutoff: bool
    required_attribute: str | None = None
    dates_prefix: str | None = None

    def output_columns(self) -> list[str]:
        cols = [self.column]
        if self.dates_prefix:
            cols += [f"{self.dates_prefix}_start_date", f"{self.dates_prefix}_end_date"]
        return cols


GARDEN_CODE = "GDN"

ATTRIBUTE_SPECS: tuple[AttributeSpec, ...] = (
    AttributeSpec("BED", "n_beds", True, False),
    AttributeSpec("HCAT", "housing_category", False, False, None, "hcat"),
    AttributeSpec("MAN", "managed_by", False, True, None, "managed_by"),
    AttributeSpec("PBC", "purpose_built", False, True),
    AttributeSpec("SHA", "exclusivity", False, True, None, "exclusivity"),
    AttributeSpec("ATB", "atb_pilot", False, True, "CUR", "atb_pilot"),
    AttributeSpec("RTYP", "rent_regime", False, True, None, "rent_regime"),
    AttributeSpec("FLRB", "bottom_floor", False, True, None, "bottom_floor"),
    AttributeSpec("FLRT", "top_floor", False, True, None, "top_floor"),
    AttributeSpec("LPT", "letting_type", False, True),
    AttributeSpec("CH", "central_heating", False, True, None, "central_heating"),
    AttributeSpec("ADAP", "adapted_prop", False, True, None, "adapted_prop"),
    AttributeSpec("EQUI", "equity", True, True, None, "equity"),
    AttributeSpec("AREA", "area_sqm", True, True, None, "area_sqm"),
    AttributeSpec("DG", "window_glazing", False, True),
    AttributeSpec("PAR", "parking", False, True, None, "parking"),
)

ATTRIBUTE_COLUMNS: tuple[str, ...] = tuple(
    c for spec in ATTRIBUTE_SPECS for c in spec.output_columns()
)


# Household head-count indicators: for each demographic code, the codes kept
# as they are, the label for all other non-null codes, the indicator prefix,
# whether the first level is dropped and whether nulls get an indicator.
def household_rules():
    from rentlens.operators.encoding import CategoryRule

    return (
        CategoryRule("language", "Lang_writ", ("ENGLISH",), "not_ENGLISH"),
        CategoryRule("gender", "Gender", None, None, drop_first=True),
        CategoryRule("nationality", "Nationality", ("BRITISH",), "not_BRITISH"),
        CategoryRule("disability", "disability", None, None, drop_first=True,
                     null_indicator=False),
        CategoryRule("marital_status", "Marital_stat", ("SING", "MAR"),
                     "not_married_not_single"),
        CategoryRule("ethnic_origin", "Ethnicity", ("1", "12", "13"), "other"),
        CategoryRule("at_risk_indicator", "At_risk", None, None, drop_first=True),
        CategoryRule("sexual_orientation", "Sexual_orientation", ("HET",), "not_HET"),
    )
