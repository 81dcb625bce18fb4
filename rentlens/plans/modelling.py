"""Plans that build the modelling table and its encoded feature map."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import features as feat
from rentlens.operators import modelling as ops
from rentlens.plans import ledger as ledger_plans
from rentlens.plans.ledger import SUMMARY_CTE
from rentlens.session import materialize, work_root
from rentlens.sources import load_tables, write_csv

MODEL_TABLES = (
    "tenancies", "tenancy_instances", "tenant_spells", "household_persons", "parties",
    "revenue_accounts", "hb_history", "tenancy_holdings", "property_elements",
)
SPLIT_SEED = 1234
TEST_SHARE = 0.3


def modelling_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per tenancy with the 26 modelling columns."""
    tables = load_tables(spark, base_dir, MODEL_TABLES)
    return ops.modelling_table(tables, ledger_plans.tenancy_arrears_summary(spark, base_dir))


def write_modelling_table(spark: SparkSession, base_dir: str, out_path: str) -> None:
    """Write the modelling table as CSV with a header (the training jobs' input)."""
    write_csv(modelling_table(spark, base_dir), out_path)


def train_test_assignment(spark: SparkSession, base_dir: str, seed: int = SPLIT_SEED,
                          test_share: float = TEST_SHARE) -> DataFrame:
    """Seeded hash split of the modelled tenancies."""
    keys = load_tables(spark, base_dir, ["tenancies"])["tenancies"].select("tenancy_ref").join(
        ledger_plans.tenancy_arrears_summary(spark, base_dir).select("tenancy_ref"),
        "tenancy_ref", "left_semi",
    )
    return ops.train_test_assignment(keys, "tenancy_ref", seed, test_share)


def split_recoded(table: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
                  exclude=()) -> DataFrame:
    """Recoded modelling table with the ``is_test`` flag."""
    recoded = feat.recode_model_table(table, exclude)
    return recoded.withColumn(
        "is_test", ops.hash_fraction(F.col(feat.KEY), str(seed)) < test_share
    )


def fit_encoder(recoded: DataFrame) -> feat.FeatureEncoderModel:
    """Fit the feature vocabulary on the training rows only."""
    text = feat.text_columns(recoded, skip=(feat.KEY, feat.LABEL, "is_test"))
    numeric = feat.numeric_columns(recoded, skip=(feat.KEY, feat.LABEL, "is_test"))
    return feat.FeatureEncoder(textCols=text, numericCols=numeric).fit(
        recoded.where(~F.col("is_test"))
    )


def encode_model_table(table: DataFrame, seed: int = SPLIT_SEED,
                       test_share: float = TEST_SHARE, exclude=(),
                       encoder_path: str | None = None):
    """(prepared rows, fitted encoder) for a modelling table.

    With ``encoder_path`` the fitted encoder (its vocabulary) is saved there
    for later scoring.
    """
    recoded = materialize(split_recoded(table, seed, test_share, exclude))
    encoder = fit_encoder(recoded)
    if encoder_path:
        encoder.write().overwrite().save(encoder_path)
    prepared = encoder.transform(recoded).select(
        feat.KEY, "is_test", F.col(feat.LABEL).alias("label"), "features", "features_vec"
    )
    return prepared, encoder


def prepare_model_table(spark: SparkSession, base_dir: str, encoder_path: str | None = None) -> DataFrame:
    """Labelled feature map per tenancy with the seeded train/test flag.

    The fitted levels are saved to ``encoder_path``, by default a fresh folder below
    the checkpoint folder.
    """
    path = encoder_path or f"{work_root(spark)}/rentlens-models/encoder-{uuid.uuid4().hex}"
    prepared, _ = encode_model_table(modelling_table(spark, base_dir), encoder_path=path)
    return prepared.drop("features_vec")


def one_hot_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text levels learned on training rows, with the dropped first level."""
    recoded = split_recoded(modelling_table(spark, base_dir))
    encoder = fit_encoder(recoded)
    return spark.createDataFrame(
        encoder.level_rows(),
        "column string, level string, position int, dropped boolean, feature string",
    )


# Reference SQL (DuckDB) --------------------------------------------------

MODELLING_CTE = SUMMARY_CTE + """,
mt_person AS (
    SELECT tenancy_ref, person_ref, household_ref FROM (
        SELECT tenancy_ref, person_ref, household_ref,
               row_number() OVER (PARTITION BY tenancy_ref
                                  ORDER BY person_ref, household_ref) AS rn
        FROM tenant_spells WHERE main_tenant_indicator = 'Y') WHERE rn = 1
),
mt_rel AS (
    SELECT person_ref, household_ref, relationship FROM (
        SELECT *, row_number() OVER (PARTITION BY person_ref, household_ref
                                     ORDER BY hop_hou_refno, relationship NULLS FIRST) AS rn
        FROM household_persons) WHERE rn = 1
),
mt_succ AS (
    SELECT tenancy_ref, successor_indicator FROM (
        SELECT *, row_number() OVER (PARTITION BY tenancy_ref
            ORDER BY start_date DESC NULLS LAST, successor_indicator DESC NULLS LAST) AS rn
        FROM tenancy_instances WHERE main_tenant_indicator = 'Y') WHERE rn = 1
),
mt_prop AS (
    SELECT tenancy_ref, property_ref FROM (
        SELECT *, row_number() OVER (PARTITION BY tenancy_ref
            ORDER BY start_date DESC NULLS LAST, property_ref ASC NULLS LAST) AS rn
        FROM tenancy_holdings) WHERE rn = 1
),
mt_elem AS (
    SELECT property_ref, element_code, attribute_code, element_numeric_value FROM (
        SELECT *, row_number() OVER (PARTITION BY property_ref, element_code
            ORDER BY start_date DESC NULLS LAST,
                     CASE WHEN element_code = 'BED' THEN NULL ELSE attribute_code END
                         DESC NULLS LAST,
                     element_numeric_value DESC NULLS LAST) AS rn
        FROM property_elements WHERE element_code IN ('BED', 'HCAT', 'LPT')) WHERE rn = 1
),
mt_hb AS (
    SELECT DISTINCT r.tenancy_ref FROM revenue_accounts r
    WHERE r.account_type = 'REN' AND r.tenancy_ref IS NOT NULL
      AND EXISTS (SELECT 1 FROM hb_history h WHERE h.account_number = r.account_number)
),
modelling_table AS (
    SELECT t.tenancy_ref, s.tenancy_type,
           CASE WHEN t.actual_end_date IS NULL THEN 'Y' ELSE 'N' END AS current_tenancy,
           p.disabled, p.at_risk_indicator, p.gender, p.ethnic_origin, p.language,
           p.marital_status, p.nationality, rel.relationship,
           CAST(CASE WHEN EXISTS (SELECT 1 FROM property_elements g
                                  WHERE g.property_ref = pr.property_ref
                                    AND g.element_code = 'GDN') THEN 1 ELSE 0 END AS INTEGER)
               AS has_garden,
           bed.element_numeric_value AS n_beds,
           CAST(CASE WHEN hb.tenancy_ref IS NULL THEN 0 ELSE 1 END AS INTEGER) AS had_hb,
           p.oap, sc.successor_indicator, p.sexual_orientation, t.tenure,
           hcat.attribute_code AS housing_category, lpt.attribute_code AS letting_type,
           CAST(s.total_months AS DOUBLE) AS total_months,
           CAST(s.percentage_in_arrears AS DOUBLE) AS percentage_in_arrears,
           CAST(s.max_consec_months AS DOUBLE) AS max_consec_months,
           CAST(s.longterm_arrears_num AS DOUBLE) AS longterm_arrears_num,
           CAST(s.current_arrears_length AS DOUBLE) AS current_arrears_length,
           CAST(s.last_arrears_status AS INTEGER) AS last_arrears_status
    FROM tenancies t
    JOIN tenancy_arrears_summary s ON s.tenancy_ref = t.tenancy_ref
    LEFT JOIN mt_person mp ON mp.tenancy_ref = t.tenancy_ref
    LEFT JOIN parties p ON p.person_ref = mp.person_ref
    LEFT JOIN mt_rel rel ON rel.person_ref = mp.person_ref AND rel.household_ref = mp.household_ref
    LEFT JOIN mt_succ sc ON sc.tenancy_ref = t.tenancy_ref
    LEFT JOIN mt_prop pr ON pr.tenancy_ref = t.tenancy_ref
    LEFT JOIN mt_elem bed ON bed.property_ref = pr.property_ref AND bed.element_code = 'BED'
    LEFT JOIN mt_elem hcat ON hcat.property_ref = pr.property_ref AND hcat.element_code = 'HCAT'
    LEFT JOIN mt_elem lpt ON lpt.property_ref = pr.property_ref AND lpt.element_code = 'LPT'
    LEFT JOIN mt_hb hb ON hb.tenancy_ref = t.tenancy_ref
)
"""

MODELLING_TABLE_SQL = "WITH " + MODELLING_CTE + "SELECT * FROM modelling_table"

TRAIN_TEST_ASSIGNMENT_SQL = "WITH " + SUMMARY_CTE + """,
keys AS (
    SELECT t.tenancy_ref FROM tenancies t
    WHERE t.tenancy_ref IN (SELECT tenancy_ref FROM tenancy_arrears_summary)
),
hashed AS (
    SELECT tenancy_ref,
           CAST(('0x' || substr(md5('1234:' || CAST(tenancy_ref AS VARCHAR)), 1, 8)) AS UBIGINT)
               / 4294967296.0 AS u
    FROM keys
)
SELECT tenancy_ref, CAST(u AS DOUBLE) AS u, u < 0.3 AS is_test FROM hashed
"""

ONE_HOT_LEVELS_SQL = "WITH " + MODELLING_CTE + """,
recoded AS (
    SELECT tenancy_ref,
        coalesce(tenancy_type, 'ND') AS tenancy_type,
        coalesce(current_tenancy, 'ND') AS current_tenancy,
        coalesce(gender, 'ND') AS gender,
        CASE WHEN coalesce(language, 'ND') IN ('ENGLISH', 'ND') THEN coalesce(language, 'ND')
             ELSE 'NON-ENGLISH' END AS language,
        coalesce(marital_status, 'ND') AS marital_status,
        CASE WHEN coalesce(nationality, 'ND') IN ('BRITISH', 'ND') THEN coalesce(nationality, 'ND')
             ELSE 'NON-BRITISH' END AS nationality,
        coalesce(relationship, 'ND') AS relationship,
        coalesce(oap, 'ND') AS oap,
        coalesce(successor_indicator, 'ND') AS successor_indicator,
        CASE WHEN sexual_orientation IS NULL THEN 'ND' ELSE 'D' END AS sexual_orientation,
        coalesce(tenure, 'ND') AS tenure,
        CASE WHEN coalesce(housing_category, 'ND') IN ('GN', 'ND')
             THEN coalesce(housing_category, 'ND') ELSE 'NON-GN' END AS housing_category,
        CASE WHEN coalesce(letting_type, 'ND') IN ('F', 'ND')
             THEN coalesce(letting_type, 'ND') ELSE 'NON-F' END AS letting_type
    FROM modelling_table
    WHERE CAST(('0x' || substr(md5('1234:' || CAST(tenancy_ref AS VARCHAR)), 1, 8)) AS UBIGINT)
              / 4294967296.0 >= 0.3
),
long AS (
    UNPIVOT recoded ON COLUMNS(* EXCLUDE (tenancy_ref)) INTO NAME "column" VALUE level
),
levels AS (
    SELECT DISTINCT "column", level FROM long
),
ranked AS (
    SELECT "column", level,
           CAST(row_number() OVER (PARTITION BY "column" ORDER BY level) AS INTEGER) AS position
    FROM levels
)
SELECT "column", level, position, position = 1 AS dropped,
       CASE WHEN position = 1 THEN NULL
            ELSE regexp_replace("column" || '_' || level, '[^A-Za-z0-9_]', '', 'g') END AS feature
FROM ranked
"""
