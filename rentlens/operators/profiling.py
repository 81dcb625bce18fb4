"""Table and column profiles, category rates and correlations.

Each profile is one aggregation pass over its input followed by an unpivot
into long form; nothing is computed per column in a driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.metrics import running_totals_desc
from rentlens.session import materialize


def _type_name(dtype: T.DataType) -> str:
    name = dtype.simpleString()
    return "timestamp" if name in ("timestamp_ntz", "timestamp_ltz") else name


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type, row count and non-null count."""
    parts = []
    for table_name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(df.columns)],
        )
        rows = F.inline(F.array(*[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(_type_name(f.dataType)).alias("data_type"),
                F.col("__rows").alias("rows"),
                F.col(f"nn_{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]))
        parts.append(agg.select(rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each column.

    Quartiles interpolate linearly between the sorted values around
    p * (n - 1); all statistics are null for a column with no values.  NaN counts
    as the largest value.  Values are counted first and then ranked by a running
    sum over ranges of values, so no task holds all values of a column.
    """
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
    ]))
    counts = materialize(df.select(pairs).where("value is not null").groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")
    ))
    totals = counts.groupBy("column").agg(
        F.sum("n").alias("count"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    ranked = running_totals_desc(counts, "value", ["n"], by=["column"]).join(F.broadcast(totals), "column")
    below = F.col("count") - F.col("cum_n")

    def value_at(place: Column) -> Column:
        return F.max(F.when((below <= place) & (place < below + F.col("n")), F.col("value")))

    quartiles = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    places = {q: p * (F.col("count") - 1) for q, p in quartiles.items()}
    squares = F.sum(F.col("n") * F.pow(F.col("value") - F.col("mean"), 2.0))
    stats = ranked.groupBy("column", "count", "mean", "min", "max").agg(
        squares.alias("squares"),
        *[value_at(F.floor(h)).alias(f"{q}_low") for q, h in places.items()],
        *[value_at(F.ceil(h)).alias(f"{q}_high") for q, h in places.items()],
    )

    def between(q: str) -> Column:
        low, high, part = F.col(f"{q}_low"), F.col(f"{q}_high"), places[q] - F.floor(places[q])
        return F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(q)

    std = F.sqrt(F.col("squares") / F.nullif(F.col("count") - 1, F.lit(0)))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return names.join(stats, "column", "left").select(
        "column", F.coalesce("count", F.lit(0).cast("long")).alias("count"), "mean",
        F.when(~F.isnan(std), std).alias("std"), "min", *[between(q) for q in quartiles], "max",
    )


def _long(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        for c in columns
    ]))
    return df.select(*extra, pairs)


def categorical_profile(df: DataFrame, columns: Sequence[str], token: str = "ND") -> DataFrame:
    """Count, distinct values, most frequent value (ties: smallest) and its frequency."""
    filled = df.select(*[F.coalesce(F.col(c), F.lit(token)).alias(c) for c in columns])
    counts = _long(filled, columns).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
    ).select(
        "column", "count", "unique", F.col("top.value").alias("top"),
        (-F.col("top.neg")).alias("freq"),
    )


def categorical_distinct_approx(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values of each text column."""
    parts = []
    for table_name, df in tables.items():
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in text])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("distinct_values"))
            for c in text
        ]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resident_profile(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Tenancies and arrears rate for each value (null included) of each column."""
    return (
        _long(df, columns, [label])
        .groupBy("column", "value")
        .agg(
            F.count(F.lit(1)).alias("tenancies"),
            F.count_if(F.col(label) == 1).alias("in_arrears"),
        )
        .withColumn("arrears_rate", F.col("in_arrears") / F.col("tenancies"))
    )


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are
    present, with the number of such rows; null below two rows or for a
    constant column."""
    idx = {c: i for i, c in enumerate(columns)}
    aggs = []
    for a in columns:
        for b in columns:
            if idx[a] <= idx[b]:
                x, y = F.col(a).cast("double"), F.col(b).cast("double")
                both = x.isNotNull() & y.isNotNull()
                aggs += [
                    F.count_if(both).alias(f"n_{idx[a]}_{idx[b]}"),
                    F.corr(x, y).alias(f"r_{idx[a]}_{idx[b]}"),
                ]
    wide = df.agg(*aggs)

    def pair(a: str, b: str) -> Column:
        i, j = sorted((idx[a], idx[b]))
        n, r = F.col(f"n_{i}_{j}"), F.col(f"r_{i}_{j}")
        return F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), n.alias("pairs"),
            F.when((n >= 2) & ~F.isnan(r), r).alias("corr"),
        )

    return wide.select(F.inline(F.array(*[pair(a, b) for a in columns for b in columns])))


def correlation_matrix(spark: SparkSession, df: DataFrame, vector_col: str,
                       names: Sequence[str]) -> DataFrame:
    """Pearson correlation of all feature pairs of a vector column (no nulls).

    The k-by-k Gram statistics are tree-aggregated across the executors; only
    the small matrix returns to the driver.  A constant feature gives null.
    """
    m = Correlation.corr(df.select(vector_col), vector_col, "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            v = float(m[i, j])
            rows.append((a, b, None if v != v else v))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def correlation_pairs(matrix: DataFrame) -> DataFrame:
    """Absolute correlation per unordered pair of distinct features."""
    return matrix.where(F.col("feature_a") < F.col("feature_b")).select(
        "feature_a", "feature_b", F.abs("corr").alias("abs_corr")
    )


def top_abs_correlations(pairs: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` strongest pairs (nulls last, ties by names), ranked 1..n."""
    order = [F.col("abs_corr").desc_nulls_last(), F.col("feature_a"), F.col("feature_b")]
    top = pairs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feature_a", "feature_b", "abs_corr",
    )
