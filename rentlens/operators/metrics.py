"""Classifier evaluation over a scored table (label, score, prediction).

Everything is an aggregation: confusion counts come from one ``agg``, and the
ROC and precision-recall curves come from counts per distinct score followed
by a distributed running sum (quantile buckets, a window inside each bucket,
and per-bucket offsets), so no step ever funnels all scores through one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import materialize

DEFAULT_THRESHOLD = 0.5


def with_prediction(df: DataFrame, score: str = "score", threshold: float = DEFAULT_THRESHOLD,
                    name: str = "prediction") -> DataFrame:
    """Class 1 exactly when the score is above ``threshold``."""
    return df.withColumn(name, (F.col(score) > threshold).cast("int"))


def _confusion(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    l, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((l == 1) & (p == 1)).alias("tp"),
        F.count_if((l == 0) & (p == 1)).alias("fp"),
        F.count_if((l == 0) & (p == 0)).alias("tn"),
        F.count_if((l == 1) & (p == 0)).alias("fn"),
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows, correct predictions and their share."""
    return _confusion(scored, label, prediction).select(
        "rows",
        (F.col("tp") + F.col("tn")).alias("correct"),
        F.try_divide(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted means.

    Any 0/0 counts as 0, as in the usual report.
    """
    c = _confusion(scored, label, prediction)
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    per = {
        "1": (_safe_div(tp, tp + fp), _safe_div(tp, tp + fn), tp + fn),
        "0": (_safe_div(tn, tn + fn), _safe_div(tn, tn + fp), tn + fp),
    }
    cols = []
    for cls, (prec, rec, sup) in per.items():
        cols += [prec.alias(f"p{cls}"), rec.alias(f"r{cls}"), sup.alias(f"s{cls}")]
    base = c.select("rows", *cols)
    base = base.select(
        "*",
        *[_safe_div(2 * F.col(f"p{k}") * F.col(f"r{k}"), F.col(f"p{k}") + F.col(f"r{k}")).alias(f"f{k}")
          for k in ("0", "1")],
    )
    n = F.col("rows").cast("double")

    def weighted(m: str) -> Column:
        return F.coalesce(
            F.try_divide(F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1"), n),
            F.lit(0.0),
        )

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    rows = [
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("rows")),
        row("weighted avg", weighted("p"), weighted("r"), weighted("f"), F.col("rows")),
    ]
    return base.select(F.inline(F.array(*rows)))


def weighted_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Support-weighted F1 of the two classes, as one row."""
    return classification_report(scored, label, prediction).where(
        F.col("class") == "weighted avg"
    ).select(F.col("f1").alias("weighted_f1"))


def hard_label_auc(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """AUC of 0/1 predictions, which is balanced accuracy: (tpr + tnr) / 2."""
    c = _confusion(scored, label, prediction)
    tpr = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    tnr = F.try_divide(F.col("tn").cast("double"), (F.col("tn") + F.col("fp")).cast("double"))
    return c.select(tpr.alias("tpr"), tnr.alias("tnr"), ((tpr + tnr) / 2).alias("auc"))


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positives and negatives per distinct score (map-side combined)."""
    return scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def running_totals_desc(counts: DataFrame, order_col: str, sum_cols: Sequence[str],
                        buckets: int = 256, by: Sequence[str] = ()) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows with ``order_col`` >= this row's.

    With ``by``, sums run within each group of those columns.

    The rows are cut into score-range buckets at approximate quantiles; a
    window runs inside each bucket and every row adds the totals of the
    buckets above it.  Only the (at most ``buckets``) cut points and bucket
    totals are small enough to meet on the driver or in a broadcast.
    """
    cuts = counts.agg(
        F.percentile_approx(order_col, [i / buckets for i in range(1, buckets)], 10 * buckets)
        .alias("q")
    ).first()["q"]
    # An empty table has no cut points; a bucketizer needs one all the same.
    finite = {float(x) for x in (cuts or []) if math.isfinite(x)} or {0.0}
    splits = [float("-inf")] + sorted(finite) + [float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=order_col, outputCol="_bucket", handleInvalid="keep"
    ).transform(counts)
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    above = Window.partitionBy(*by).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(above), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
    )
    within = Window.partitionBy(*by, "_bucket").orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = bucketed.select(
        "*", *[F.sum(c).over(within).alias(f"_w_{c}") for c in sum_cols]
    )
    return running.join(F.broadcast(offsets), [*by, "_bucket"]).select(
        *counts.columns,
        *[(F.col(f"_w_{c}") + F.col(f"_o_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )


def _curve_base(counts: DataFrame) -> DataFrame:
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return running_totals_desc(counts, "threshold", ["pos", "neg"]).crossJoin(
        F.broadcast(totals)
    )


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """False and true positive rate at every distinct score threshold."""
    base = _curve_base(materialize(score_counts(scored, label, score)))
    return base.select(
        "threshold",
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("tpr"),
    )


def precision_recall_curve(scored: DataFrame, label: str = "label",
                           score: str = "score") -> DataFrame:
    """Precision and recall at every distinct score threshold."""
    base = _curve_base(materialize(score_counts(scored, label, score)))
    return base.select(
        "threshold",
        F.col("cum_pos").alias("tp"),
        F.col("cum_neg").alias("fp"),
        F.try_divide(F.col("cum_pos").cast("double"),
                     (F.col("cum_pos") + F.col("cum_neg")).cast("double")).alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P").cast("double")).alias("recall"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Probability that a positive outscores a negative, ties counting half.

    Each distinct score contributes its positives times the negatives scored
    strictly below it, plus half its own positive-negative ties.
    """
    counts = materialize(score_counts(scored, label, score))
    base = _curve_base(counts)
    contrib = F.col("pos") * (F.col("N") - F.col("cum_neg")) + 0.5 * F.col("pos") * F.col("neg")
    agg = base.agg(F.sum(contrib.cast("double")).alias("u"))
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name)
                          for c, name in (("pos", "positives"), ("neg", "negatives"))])
    return totals.crossJoin(agg).select(
        "positives",
        "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("u") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
    )


def group_metrics(scored: DataFrame, by: str, label: str = "label", score: str = "probability",
                  prediction: str = "prediction") -> DataFrame:
    """Accuracy, macro precision and recall, weighted F1 and AUC of each group, as fractions.

    One set of counts per group and distinct score gives every figure, so the scored rows
    are read once however many models or folds they hold.  ``prediction`` must follow from
    the score.  Any 0/0 counts as 0, but a group without both labels has no AUC.  Rows
    without a label are left out.
    """
    counts = materialize(scored.where(F.col(label).isNotNull()).groupBy(by, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
        F.max(prediction).alias("predicted")))
    # A positive outscores the negatives below it and half of those at its own score.
    beaten = F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2)
    c = running_totals_desc(counts, "threshold", ["neg"], by=[by]).groupBy(by).agg(
        F.sum("pos").alias("p"), F.sum("neg").alias("n"), F.sum(beaten).alias("lost"),
        F.sum(F.col("pos") * F.col("predicted")).alias("tp"), F.sum(F.col("neg") * F.col("predicted")).alias("fp"))
    p, n, tp, fp = (F.col(x).cast("double") for x in ("p", "n", "tp", "fp"))
    tn, fn = n - fp, p - tp
    f1 = lambda hit, wrong, missed: _safe_div(2 * hit, 2 * hit + wrong + missed)
    return c.select(
        by, (F.col("p") + F.col("n")).alias("rows"), ((tp + tn) / (p + n)).alias("accuracy"),
        ((_safe_div(tp, tp + fp) + _safe_div(tn, tn + fn)) / 2).alias("macro_precision"),
        ((_safe_div(tp, p) + _safe_div(tn, n)) / 2).alias("macro_recall"),
        ((p * f1(tp, fp, fn) + n * f1(tn, fn, fp)) / (p + n)).alias("weighted_f1"),
        F.when((p > 0) & (n > 0), 1 - F.col("lost") / (p * n)).alias("auc"))


def model_leaderboard(scored: DataFrame, by: str = "model") -> DataFrame:
    """Models ranked by AUC (ties by name), with accuracy and weighted F1, in percent."""
    percent = [F.bround(F.col(c) * 100, 1).alias(c) for c in ("accuracy", "weighted_f1", "auc")]
    rank = F.row_number().over(Window.orderBy(F.col("auc").desc_nulls_last(), by)).cast("int")
    return group_metrics(scored, by).select(by, *percent).withColumn("rank", rank)
