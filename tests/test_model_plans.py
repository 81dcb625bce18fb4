"""Model queries end to end, with few rounds and folds to keep them short."""

import pytest

from rentlens.operators import models as ops
from rentlens.plans import models as plans
from tests.conftest import data_dir

BASE = "sf0.01"
FULL = ops.make_classifier


def test_leaderboard_and_ablation(spark):
    board = plans.compare_models(spark, data_dir(BASE)).orderBy("rank").collect()
    assert {r.model for r in board} == set(ops.RANKED_MODELS) and [r.rank for r in board] == [1, 2, 3, 4, 5]
    assert board[0].auc >= 95 and all(a.auc >= b.auc for a, b in zip(board, board[1:]))
    with_it, without = plans.leakage_ablation(spark, data_dir(BASE)).collect()
    assert with_it.auc >= 0.95 and without.auc < with_it.auc


def test_importance_names_the_leaking_feature(spark):
    rows = plans.feature_importance(spark, data_dir(BASE)).orderBy("rank").collect()
    assert rows[0].feature == plans.LEAKING_FEATURE
    assert sum(r.importance for r in rows) == pytest.approx(1)


def test_stacking(spark):
    rows = plans.fit_stacking(spark, data_dir(BASE)).collect()
    assert rows and all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)
