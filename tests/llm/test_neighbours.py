"""Nearest neighbours against a brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import neighbours
from rentlens.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, node int, score string"


def brute(rows: list, queries: set, k: int) -> dict:
    good = {(i, tuple(v)) for i, v in rows if i is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids, x = np.array([i for i, _ in good]), np.array([v for _, v in good])
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for i in np.flatnonzero(np.isin(ids, list(queries))):
        scores = np.where(ids == ids[i], -9, x @ x[i]).round(12)
        best = np.lexsort((ids, -scores))[:k]
        out[int(ids[i])] = [(int(ids[b]), scores[b]) for b in best if scores[b] > -9]
    return out


def test_recall_over_several_groups(spark, monkeypatch):
    """Clusters, copies and lone vectors, made for the test, over many groups of tasks."""
    for name, size in (("START", 100), ("HOSTS", 150), ("PART", 200), ("LINKS", 12), ("BACK", 6), ("BEAM", 60)):
        monkeypatch.setattr(neighbours, name, size)
    r = np.random.default_rng(4)
    x = r.normal(size=(1500, 24))
    x[:300] = x[0] + r.normal(size=(300, 24)) * 0.02
    x[300:400] = x[300]
    rows = [(i * 3, v.tolist()) for i, v in enumerate(r.permutation(x))]
    want = brute(rows, {i for i, _ in rows if i % 10 == 0}, 5)
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA).repartition(4)
    got = {}
    for row in sorted(nearest_neighbours(df, F.expr("vec_id % 10 = 0"), beam=60).collect()):
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert got.keys() == want.keys() and all(len(g) == 5 for g in got.values())
    truth = {i: dict(w) for i, w in want.items()}
    shared = [v in truth[i] for i, g in got.items() for v, _ in g]
    assert np.mean(shared) >= 0.95
    for i, g in got.items():
        assert [s for _, s in g] == sorted((s for _, s in g), reverse=True)
        assert all(s == pytest.approx(truth[i][v]) for v, s in g if v in truth[i])


def test_odd_rows(spark):
    """Small table: all is found, with ties by id, and unusable vectors are left out."""
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 3.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [-1.0, 0.0]), (9, [1.0, 0.0]), (9, [1.0, 0.0]),
            (None, [1.0, 0.0]), (10, [1e-200, 1e-200])]
    df = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    got = {}
    for row in sorted(nearest_neighbours(df, F.expr("vec_id in (0, 3, 9)"), k=3).collect()):
        got.setdefault(row.query_id, []).append((row.rank, row.vec_id, round(row.score, 6)))
    assert got == {0: [(1, 1, 1.0), (2, 9, 1.0), (3, 10, 0.707107)], 9: [(1, 0, 1.0), (2, 1, 1.0), (3, 10, 0.707107)]}
    assert nearest_neighbours(df.where("vec_id = 1"), F.lit(True)).count() == 0
    assert nearest_neighbours(df.where("false"), F.lit(True)).count() == 0


def test_no_table_is_sent_whole_to_the_driver(spark):
    """The joins hold for any number of queries, also where tables are small enough to broadcast."""
    df = spark.createDataFrame([(i, [1.0, float(i)], 1, "x") for i in range(30)], SCHEMA)
    found = nearest_neighbours(df, F.expr("vec_id % 5 = 0"))
    assert found.count() == 30
    assert "Broadcast" not in found._jdf.queryExecution().toString()
