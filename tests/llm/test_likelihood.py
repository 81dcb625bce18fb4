"""Likelihoods against plain counts and a dense forward recursion."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlens.llm import likelihood
from rentlens.llm.likelihood import CLASSES, STATES, HiddenMarkovModel, likelihood_report, text_likelihoods
from tests.conftest import data_dir


def test_recursions_match_every_path():
    """Forward likelihood and expected counts against a sum over all state paths."""
    model, r = HiddenMarkovModel(np.ones(CLASSES)), np.random.default_rng(1)
    kinds, by_row = r.integers(0, CLASSES, 5), np.array([0, 3, 3, 5])
    total, table = [], np.zeros((1 + STATES + CLASSES, STATES))
    for a, b in ((0, 3), (3, 5)):
        paths = np.array(np.meshgrid(*[range(STATES)] * (b - a))).reshape(b - a, -1).T
        p = model.start[paths[:, 0]] * np.prod([model.emit[kinds[a + t], paths[:, t]] for t in range(b - a)], axis=0)
        for t in range(1, b - a):
            p = p * model.move[paths[:, t - 1], paths[:, t]]
        total.append(math.log(p.sum()))
        for path, w in zip(paths, p / p.sum()):
            table[0, path[0]] += w
            for t, s in enumerate(path):
                table[1 + STATES + kinds[a + t], s] += w
                if t:
                    table[1 + path[t - 1], s] += w
    np.testing.assert_allclose(model.forward(kinds, by_row), [total[0], 0, total[1]], rtol=1e-9)
    np.testing.assert_allclose(model.expected(kinds, by_row), table, atol=1e-9)


@pytest.mark.parametrize("carried", [likelihood.CARRIED, 3])
def test_base_matches_counts(spark, monkeypatch, carried):
    """Texts made up for the test, with a repeated row and ids that clash."""
    monkeypatch.setattr(likelihood, "CARRIED", carried)
    texts = ["the cat sat", "The dog SAT", None, "", "a new word", "the the the cat", "É é x" * 30]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), *enumerate(texts[3:], 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    train = spark.createDataFrame([(t,) for t in texts[:4]], "text string")
    low = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "").split() + ["\n"]
    counts = Counter(w for t in texts[:4] for w in low(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or -1, len(low(t)), sum(w in counts for w in low(t)), n,
                   round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in low(t)), 6)) for i, t in rows)
    got = text_likelihoods(df, train).collect()
    assert sorted((r.doc or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    assert text_likelihoods(df.limit(0), train.limit(0)).count() == 0


def test_states_beat_word_frequencies(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    held = likelihood_report(docs).where("held_out")
    assert held.agg(F.sum("score") - F.sum("base_score")).first()[0] > 0


def test_every_round_learns_from_all_texts(spark, monkeypatch):
    """Made-up texts, more than a sample would hold; rounds end once they gain little."""
    seen, gains, learn = [], [], likelihood._round

    def watched(codes, model):
        seen.append(codes.agg(F.sum(F.length("codes")) / 2).first()[0])
        gains.append(learn(codes, model) / model.tokens)
        return gains[-1] * model.tokens

    monkeypatch.setattr(likelihood, "_round", watched)
    texts = spark.range(5000).select(F.concat(F.lit("text number "), "id").alias("text"))
    likelihood.fit_language_model(texts, likelihood.word_counts(texts))
    assert set(seen) == {5000 * 4} and 2 <= len(seen) <= likelihood.ROUNDS
    steps = np.diff(gains)
    assert (steps[:-1] >= likelihood.GAIN).all() and (steps[-1] < likelihood.GAIN or len(seen) == likelihood.ROUNDS)


def test_texts_of_like_length_share_blocks(monkeypatch):
    """Long texts among short ones don't make every block take as many steps as they have words."""
    monkeypatch.setattr(likelihood, "TRAINING_BLOCK", 2100)
    texts = pa.array([None if i == 3 else "a " * (1000 if i % 10 == 0 else 10) for i in range(40)])
    model = likelihood.LanguageModel.__new__(likelihood.LanguageModel)
    model.words = np.zeros(0, np.uint64)
    found = list(likelihood._encode(model)(iter([pa.RecordBatch.from_pydict({"text": texts})])))
    steps = [np.frombuffer(b.column("active")[0].as_py(), np.int32) for b in found]
    assert sum(map(len, steps)) == 4 * 1001 + 11 and sum(s.sum() for s in steps) == 4 * 1001 + 35 * 11 + 1
