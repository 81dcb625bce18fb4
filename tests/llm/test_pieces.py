"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

import sentencepiece

from rentlens.llm.pieces import encode_pieces
from tests.conftest import data_dir


def made_up_texts() -> list[str | None]:
    """Strings made for the test from odd characters."""
    r = random.Random(1)
    odd = ["a", "the", " ", "  ", "\n", "\t", "▁", "1", "99", "é", "ñ", "ß", "日本", "\U0001F600", ".", ",,", "'s",
           "\x00", " ", "é", "ing", "THE", "({", "　", "Ж", "�", "<0x0A>", "<s>", "--", "=="]
    return [None, "", " ", "x" * 3000, " " * 50, *("".join(r.choices(odd, k=r.randint(1, 40))) for _ in range(800))]


def test_ids_and_texts_match_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [(i, t, "x") for i, t in enumerate(made_up_texts())]
    made = spark.createDataFrame(texts, "doc_id long, text string, ids string")
    real = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    for df in (made, real):
        want = {r.doc_id: library.encode(r.text or "") for r in df.collect()}
        got = {r.row.doc_id: r for r in encode_pieces(df, path).collect()}
        assert {k: r.ids for k, r in got.items()} == want
        assert all(r.n_tokens == len(r.ids) and r.decoded == library.decode(r.ids) for r in got.values())


def test_empty_table(spark):
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string")).count() == 0
