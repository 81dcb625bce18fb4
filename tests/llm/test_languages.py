"""Language identification: probabilities that add up, and held-out accuracy."""

import os

import numpy as np
from pyspark.sql import functions as F

from rentlens.llm.languages import (
    CharacterModel, fit_languages, language_report, predict_languages,
)
from tests.conftest import data_dir


def test_probabilities_add_up_to_one():
    r = np.random.default_rng(0)
    text = r.integers(65, 75, 4000).astype(np.uint64)
    code = (text[:-3] << np.uint64(48)) | (text[1:-2] << np.uint64(32)) | (text[2:-1] << np.uint64(16)) | text[3:]
    model = CharacterModel(*np.unique(code[:600], return_counts=True))
    alphabet = np.unique(text[3:603])
    for context in (code[0], code[900], np.uint64(0xABCDABCDABCD0000)):
        start = (context >> np.uint64(16)) << np.uint64(16)
        known = np.exp(model.log_probability(start | alphabet)).sum()
        unseen = np.exp(model.log_probability(np.array([start | np.uint64(999)])))[0]
        assert abs(known + unseen - 1) < 1e-9


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    found = language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_texts(spark):
    """Rows made up for the test."""
    train = [("the cat and the dog " * 3, "en"), ("le chat et le chien " * 3, "fr"), (None, "en"), ("x", None)]
    model = fit_languages(spark.createDataFrame(train, "text string, lang string"))
    texts = ["the dog", "le chien", None, "", "12 !?", "日本語", "the cat " * 20000,
             "\u0301\u0302", "\U0002001e", "\U00030000"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r for r in predict_languages(df, model).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "fr", "und", "und", "und"]
    assert got[5].lang_pred in ("en", "fr") and got[6].lang_pred == "en"
    # Marks alone are no letters; letters beyond the first 65,536 code points are.
    assert got[7].lang_pred == "und" != got[8].lang_pred and got[9].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values()) and got[2].rejected
    empty = spark.createDataFrame([], "text string, lang string")
    assert fit_languages(empty) is None
    assert {r.lang_pred for r in predict_languages(df, None).collect()} == {"und"}
