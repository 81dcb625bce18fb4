"""Model features: recode the modelling table, then encode it as a feature map.

``recode_model_table`` is a stateless projection.  ``FeatureEncoder`` is a
``pyspark.ml`` Estimator: fitting learns the text levels of the training rows
in one distributed job; the fitted ``FeatureEncoderModel`` is saved with the
rest of a pipeline and applies the same vocabulary at scoring time, so levels
never leak from test or scoring rows and unseen levels give all-zero
indicators.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions import codes as C
from rentlens.operators.encoding import level_table

# Recoding of the modelling table's text columns before encoding: the codes
# kept as they are (besides the not-disclosed token) and the label for all
# other values.
MODEL_BUCKETS = {
    "language": (("ENGLISH",), "NON-ENGLISH"),
    "nationality": (("BRITISH",), "NON-BRITISH"),
    "sexual_orientation": ((), "D"),
    "housing_category": (("GN",), "NON-GN"),
    "letting_type": (("F",), "NON-F"),
}
DROPPED_COLUMNS = ("disabled", "at_risk_indicator", "ethnic_origin")
KEY, LABEL = "tenancy_ref", "last_arrears_status"


def sanitize_names(df: DataFrame) -> DataFrame:
    """Rename columns to letters, digits and underscores; refuse collisions."""
    names = [C.sanitize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after cleaning: {names}")
    return df.toDF(*names)


def recode_model_table(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Derive disability, drop raw flags, fill gaps and bucket codes.

    Text nulls become 'ND' and numeric nulls 0 (the label is left alone).
    """
    df = df.withColumn(
        "disability", C.disability_flag(F.col("disabled"), F.col("at_risk_indicator"))
    ).drop(*DROPPED_COLUMNS, *exclude)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in (KEY, LABEL):
            cols.append(c)
        elif isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(C.NOT_DISCLOSED))
            if f.name in MODEL_BUCKETS:
                keep, other = MODEL_BUCKETS[f.name]
                c = C.bucket_keep_token(c, keep, other)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.coalesce(c.cast("double"), F.lit(0.0)).alias(f.name))
    return sanitize_names(df.select(*cols))


def text_columns(df: DataFrame, skip: Sequence[str] = (KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def numeric_columns(df: DataFrame, skip: Sequence[str] = (KEY, LABEL)) -> list[str]:
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, T.StringType) and f.name not in skip]


class _EncoderParams(Params):
    textCols = Param(Params._dummy(), "textCols", "text columns to encode",
                     TypeConverters.toListString)
    numericCols = Param(Params._dummy(), "numericCols", "numeric columns passed through",
                        TypeConverters.toListString)
    mapCol = Param(Params._dummy(), "mapCol", "output feature map column",
                   TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "output feature vector column",
                      TypeConverters.toString)


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn one indicator per text level seen in training, except the first."""

    @keyword_only
    def __init__(self, *, textCols=None, numericCols=None, mapCol="features",
                 vectorCol="features_vec"):
        super().__init__()
        self._setDefault(mapCol="features", vectorCol="features_vec")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        text = self.getOrDefault(self.textCols)
        levels: dict[str, list[str]] = {c: [] for c in text}
        if text:
            for row in level_table(dataset, text).collect():
                levels[row["column"]].append(row["level"])
        model = FeatureEncoderModel(
            levelsJson=json.dumps({c: sorted(v) for c, v in levels.items()}),
            textCols=text,
            numericCols=self.getOrDefault(self.numericCols),
            mapCol=self.getOrDefault(self.mapCol),
            vectorCol=self.getOrDefault(self.vectorCol),
        )
        return model


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted vocabulary: numeric columns plus 0/1 level indicators."""

    levelsJson = Param(Params._dummy(), "levelsJson", "fitted levels per text column",
                       TypeConverters.toString)

    @keyword_only
    def __init__(self, *, levelsJson="{}", textCols=None, numericCols=None,
                 mapCol="features", vectorCol="features_vec"):
        super().__init__()
        self._setDefault(mapCol="features", vectorCol="features_vec", levelsJson="{}")
        self._set(**self._input_kwargs)

    def levels(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.levelsJson))

    def level_rows(self) -> list[tuple[str, str, int, bool, str | None]]:
        """(column, level, position, dropped, feature) for every fitted level."""
        out = []
        for col, levels in self.levels().items():
            for i, lv in enumerate(levels):
                dropped = i == 0
                name = None if dropped else C.sanitize_name(f"{col}_{lv}")
                out.append((col, lv, i + 1, dropped, name))
        return out

    def indicator_groups(self) -> list[tuple[str, str, list[str]]]:
        """(feature, column, levels) with levels merged when names coincide."""
        groups: dict[str, tuple[str, list[str]]] = {}
        for col, lv, _, dropped, name in self.level_rows():
            if dropped:
                continue
            groups.setdefault(name, (col, []))[1].append(lv)
        return [(name, col, lvs) for name, (col, lvs) in groups.items()]

    def feature_names(self) -> list[str]:
        return list(self.getOrDefault(self.numericCols)) + [
            g[0] for g in self.indicator_groups()
        ]

    def feature_exprs(self):
        exprs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                 for c in self.getOrDefault(self.numericCols)]
        exprs += [F.coalesce(F.col(col).isin(lvs), F.lit(False)).cast("double")
                  for _, col, lvs in self.indicator_groups()]
        return exprs

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.feature_names()
        exprs = self.feature_exprs()
        pairs = [x for n, e in zip(names, exprs) for x in (F.lit(n), e)]
        return dataset.select(
            "*",
            F.create_map(*pairs).alias(self.getOrDefault(self.mapCol)),
            array_to_vector(F.array(*exprs)).alias(self.getOrDefault(self.vectorCol)),
        )
