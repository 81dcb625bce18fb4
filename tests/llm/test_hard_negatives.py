"""Hard negatives against a brute-force search."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import hard_negatives
from rentlens.llm.hard_negatives import mine_hard_negatives


def brute(rows: list, k: int = 5, m: int = 3, low: int = 50, high: int = 95) -> set[tuple]:
    """rows: (id, vector, label)."""
    good = {}
    for i, v, label in rows:
        if i is None or v is None or label is None or any(x is None or not np.isfinite(x) for x in v):
            continue
        good[i] = min(good.get(i, (label, v)), (label, v))
    ids, x = list(good), np.floor(256 * np.array([v for _, v in good.values()])).astype(np.int64)
    out = set()
    for a in range(len(ids)):
        if ids[a] % 5:
            continue
        scores = (x @ x[a]).tolist()
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        same = [i for i in order if good[ids[i]][0] == good[ids[a]][0]][:k]
        for p in same:
            fits = [i for i in order if good[ids[i]][0] != good[ids[a]][0]
                    and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            out |= {(ids[a], ids[p], r, ids[i], scores[p], scores[i]) for r, i in enumerate(fits[:m], 1)}
    return out


def made_up_vectors(scale: float) -> list[tuple]:
    """Loose and tight clusters with ties, made for the test."""
    r = random.Random(9)
    centres = [[r.gauss(0, scale) for _ in range(7)] for _ in range(6)]
    rows = []
    for i in range(500):
        c = r.choice(centres)
        v = [x + r.gauss(0, scale * r.choice([0, 0.05, 0.5])) for x in c]
        rows.append((i, v, r.randrange(3)))
    rows[7], rows[8], rows[10] = (7, None, 1), (8, [1.0, None] + [0.0] * 5, 1), (10, [float("nan")] * 7, 0)
    rows[15], rows[20] = (15, [0.0] * 7, 1), (20, rows[20][1], None)
    return [*rows, (None, centres[0], 1), rows[30], (35, centres[1], 0)]


@pytest.mark.parametrize("scale,block", [(0.3, 16384), (0.3, 60), (3000.0, 200)])
def test_matches_brute_force(spark, monkeypatch, scale, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "GROUP", 40)
    rows = made_up_vectors(scale)
    df = spark.createDataFrame([(*r, r[0], "x") for r in rows],
                               "vec_id long, embedding array<double>, label int, id long, v string")
    got = [tuple(r) for r in mine_hard_negatives(df, F.expr("vec_id % 5 = 0")).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute(rows)


def test_blocks_in_many_tasks(spark, monkeypatch):
    """Anchors find all blocks where groups lie in tasks of their own, and scores stay exact.

    The vectors are made up: two anchors are far longer than the rows of other blocks.
    """
    monkeypatch.setattr(hard_negatives, "BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "GROUP", 20)
    rows = made_up_vectors(0.3)
    for i in (100, 205):
        rows[i] = (i, [9973.0 * x for x in rows[i][1]], rows[i][2])
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = {tuple(r) for r in mine_hard_negatives(df, F.expr("vec_id % 5 = 0")).collect()}
    finally:
        spark.conf.set(setting, before)
    assert got == brute(rows)


def test_search_ends_early():
    """Anchors in a tight cluster settle without a visit to the far cells."""
    r = np.random.default_rng(1)
    rows = np.floor(256 * np.concatenate([r.normal(5, 0.01, (200, 8)), r.normal(-5, 3, (3000, 8))]))
    books = [hard_negatives._codebook(rows[:, :4]), hard_negatives._codebook(rows[:, 4:])]
    index = hard_negatives._MultiIndex(np.arange(3200), np.zeros(3200), rows, books)
    seen = []
    index.search(rows[0], lambda _, ids, s: seen.append(len(ids)) or s > 0,
                 lambda _, s, bound: len(s) >= 5 and np.sort(s)[-5] > bound)
    assert 200 <= sum(seen) < 2000


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
