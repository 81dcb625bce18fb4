"""Quality scores: held-out accuracy, word vectors by hand, and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from rentlens.llm.quality import _AT, _SIGN, WIDTH, fit_quality, quality_report, score_quality, tokens, word_vectors
from tests.conftest import data_dir


def test_word_vectors_match_a_plain_count(spark):
    texts = ["one two, two two", "", None, "Three one"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    want = {}
    for t in texts:
        raw = np.frombuffer((t or "").encode(), np.uint8)
        row = tokens(raw, np.array([0, len(raw)]))[0].tolist()
        for i, a in enumerate(row):
            for j, b in enumerate(row):
                if 0 < abs(i - j) <= 4:
                    for at, sign in zip(_AT, _SIGN):
                        want.setdefault(a, np.zeros(WIDTH))[at[b]] += sign[b]
    got = word_vectors(df)
    for a, v in want.items():
        np.testing.assert_allclose(got[a], v / max(np.linalg.norm(v), 1e-9), atol=1e-5)


def test_held_out_accuracy(spark):
    read = lambda t: spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{t}.parquet"))
    labels = read("labels").select("doc_id", "quality")
    found = quality_report(read("documents"), labels).join(labels, "doc_id").where("held_out")
    rows = found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert all(share > 0.9 for _, share in rows) and len(rows) == 2


def test_odd_rows(spark):
    """Rows made up for the test."""
    df = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (None, "a b", 3.0), (2, "x!! " * 9000, None)],
                               "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = score_quality(df, fit_quality(df, none)).collect()
    assert len(got) == 4 and all(r.score == 0.5 for r in got)
    one = spark.createDataFrame([(1, 1), (1, 1), (9, 0), (2, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(df, fit_quality(df, one)).collect())
    assert score_quality(df.limit(0), fit_quality(df.limit(0), none)).count() == 0
