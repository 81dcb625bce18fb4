"""Category indicators: learn the levels of text columns, then emit 0/1 columns.

Levels are learned in one distributed job (unpivot, distinct) and only the
vocabulary -- a handful of codes per column -- reaches the driver.  Applying
the vocabulary is a plain projection of ``col <=> level`` comparisons, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions import codes as C


@dataclass(frozen=True)
class CategoryRule:
    """How one text column becomes indicators.

    ``keep`` lists the codes kept as they are (``None`` keeps all), anything
    else non-null becomes ``other``.  ``drop_first`` drops the first level in
    code-point order; ``null_indicator`` adds ``<prefix>_nan`` for nulls.
    """

    column: str
    prefix: str
    keep: tuple[str, ...] | None = None
    other: str | None = None
    drop_first: bool = False
    null_indicator: bool = True

    def recoded(self) -> Column:
        col = F.col(self.column)
        if self.keep is None:
            return col
        return C.bucket_keep_null(col, self.keep, self.other)


@dataclass
class CategoryVocabulary:
    """Fitted levels per rule, in code-point order, and the indicator names."""

    rules: list[CategoryRule]
    levels: dict[str, list[str]] = field(default_factory=dict)
    sanitize: bool = False

    def indicator_name(self, rule: CategoryRule, level: str) -> str:
        name = f"{rule.prefix}_{level}"
        return C.sanitize_name(name) if self.sanitize else name

    def indicators(self) -> list[tuple[CategoryRule, str | None, str]]:
        """(rule, level or None for the null indicator, name) in output order."""
        out = []
        for rule in self.rules:
            levels = self.levels.get(rule.column, [])
            kept = levels[1:] if rule.drop_first else levels
            out += [(rule, lv, self.indicator_name(rule, lv)) for lv in kept]
            if rule.null_indicator:
                out.append((rule, None, f"{rule.prefix}_nan"))
        return out

    def indicator_columns(self, source_prefix: str = "") -> list[Column]:
        """0/1 integer columns, reading recoded values from ``source_prefix + column``."""
        cols = []
        for rule, level, name in self.indicators():
            value = F.col(source_prefix + rule.column)
            hit = value.isNull() if level is None else F.coalesce(value == level, F.lit(False))
            cols.append(hit.cast("int").alias(name))
        return cols

    def to_json(self) -> str:
        return json.dumps(
            {"rules": [asdict(r) for r in self.rules], "levels": self.levels,
             "sanitize": self.sanitize}
        )

    @classmethod
    def from_json(cls, text: str) -> "CategoryVocabulary":
        raw = json.loads(text)
        rules = [
            CategoryRule(**{**r, "keep": tuple(r["keep"]) if r["keep"] is not None else None})
            for r in raw["rules"]
        ]
        return cls(rules, {k: list(v) for k, v in raw["levels"].items()}, raw["sanitize"])


def recode(df: DataFrame, rules: Sequence[CategoryRule]) -> DataFrame:
    """Replace each rule's column by its recoded value (other columns kept)."""
    targets = {r.column: r for r in rules}
    return df.select(
        *[targets[c].recoded().alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def level_table(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Distinct non-null (column, level) pairs of already recoded columns."""
    columns = list(columns)
    pairs = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
            for c in columns
        ])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column", "p.level")
        .where(F.col("level").isNotNull())
        .distinct()
    )


def fit_vocabulary(
    recoded: DataFrame, rules: Sequence[CategoryRule], sanitize: bool = False
) -> CategoryVocabulary:
    """Learn the levels present in ``recoded`` (rules already applied)."""
    levels: dict[str, list[str]] = {r.column: [] for r in rules}
    for row in level_table(recoded, [r.column for r in rules]).collect():
        levels[row["column"]].append(row["level"])
    return CategoryVocabulary(list(rules), {k: sorted(v) for k, v in levels.items()}, sanitize)


def long_indicators(df: DataFrame, key_cols: Sequence[str], vocab: CategoryVocabulary,
                    value_name: str = "value") -> DataFrame:
    """Key columns plus one (indicator, value) row per fitted indicator."""
    pairs = F.inline(
        F.array(*[
            F.struct(F.lit(name).alias("indicator"), c.alias(value_name))
            for c, (_, _, name) in zip(vocab.indicator_columns(), vocab.indicators())
        ])
    )
    return df.select(*key_cols, pairs)
