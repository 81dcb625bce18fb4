"""Evaluation plans over tenancies scored by their own arrears history.

The scored table is the arrears summary with the share of months in arrears
as the score and the last arrears status as the label: a transparent,
deterministic classifier that the evaluation operators can be checked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import metrics as ops
from rentlens.plans import ledger as ledger_plans
from rentlens.plans.ledger import SUMMARY_CTE


def scored_tenancies(spark: SparkSession, base_dir: str) -> DataFrame:
    """(tenancy_ref, label, score, prediction) from the arrears summary."""
    summary = ledger_plans.tenancy_arrears_summary(spark, base_dir)
    return ops.with_prediction(
        summary.select(
            "tenancy_ref",
            F.col("last_arrears_status").alias("label"),
            (F.col("percentage_in_arrears") / 100).alias("score"),
        )
    )


def accuracy_at_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.accuracy(scored_tenancies(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.classification_report(scored_tenancies(spark, base_dir))


def hard_label_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.hard_label_auc(scored_tenancies(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.roc_curve(scored_tenancies(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.roc_auc(scored_tenancies(spark, base_dir))


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.precision_recall_curve(scored_tenancies(spark, base_dir))


# Reference SQL (DuckDB) --------------------------------------------------

SCORED_CTE = SUMMARY_CTE + """,
scored AS (
    SELECT tenancy_ref, last_arrears_status AS label,
           percentage_in_arrears / 100 AS score,
           CASE WHEN percentage_in_arrears / 100 > 0.5 THEN 1 ELSE 0 END AS prediction
    FROM tenancy_arrears_summary
),
conf AS (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM scored
),
per_score AS (
    SELECT score AS threshold,
           count(*) FILTER (WHERE label = 1) AS pos,
           count(*) FILTER (WHERE label = 0) AS neg
    FROM scored GROUP BY score
),
curve AS (
    SELECT threshold, pos, neg,
           sum(pos) OVER (ORDER BY threshold DESC) AS cum_pos,
           sum(neg) OVER (ORDER BY threshold DESC) AS cum_neg,
           (SELECT count(*) FROM scored WHERE label = 1) AS P,
           (SELECT count(*) FROM scored WHERE label = 0) AS N
    FROM per_score
)
"""

ACCURACY_AT_THRESHOLD_SQL = "WITH " + SCORED_CTE + """
SELECT rows, tp + tn AS correct, (tp + tn) / rows AS accuracy FROM conf
"""

CLASSIFICATION_REPORT_SQL = "WITH " + SCORED_CTE + """,
pc AS (
    SELECT rows,
        coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
        tn + fp AS s0,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
        tp + fn AS s1
    FROM conf
),
pf AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
              coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1
    FROM pc
)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM pf
UNION ALL SELECT '1', p1, r1, f1, s1 FROM pf
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, rows FROM pf
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(rows, 0), 0),
    coalesce((r0 * s0 + r1 * s1) / nullif(rows, 0), 0),
    coalesce((f0 * s0 + f1 * s1) / nullif(rows, 0), 0), rows FROM pf
"""

HARD_LABEL_AUC_SQL = "WITH " + SCORED_CTE + """
SELECT tp / nullif(tp + fn, 0) AS tpr, tn / nullif(tn + fp, 0) AS tnr,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
FROM conf
"""

ROC_CURVE_SQL = "WITH " + SCORED_CTE + """
SELECT threshold, cum_neg / nullif(N, 0) AS fpr, cum_pos / nullif(P, 0) AS tpr FROM curve
"""

PRECISION_RECALL_CURVE_SQL = "WITH " + SCORED_CTE + """
SELECT threshold, CAST(cum_pos AS BIGINT) AS tp, CAST(cum_neg AS BIGINT) AS fp,
       cum_pos / (cum_pos + cum_neg) AS precision, cum_pos / nullif(P, 0) AS recall
FROM curve
"""

ROC_AUC_SQL = "WITH " + SCORED_CTE + """
SELECT (SELECT count(*) FROM scored WHERE label = 1) AS positives,
       (SELECT count(*) FROM scored WHERE label = 0) AS negatives,
       (SELECT CASE WHEN max(P) > 0 AND max(N) > 0 THEN
            sum(pos * (N - cum_neg) + 0.5 * pos * neg) / (max(P) * max(N)) END
        FROM curve) AS auc
"""
