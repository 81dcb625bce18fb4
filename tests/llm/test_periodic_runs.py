"""Periodic runs against a brute-force search over all periods."""

import random

import numpy as np
import pytest

from rentlens.llm.arrays import words
from rentlens.llm.periodic_runs import collapse_runs, runs_of_rows


def brute(x: list, least: int) -> list[tuple[int, int, int]]:
    out = {}
    for q in range(1, len(x) // 2 + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            if j - i >= q:
                out.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in out.items() if e - s >= max(least, 2 * q))


def collapsed(x: list, runs: list) -> str:
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(x) if i not in gone)


def made_up_texts() -> list[str | None]:
    """Random words with loops of all lengths, made for the test."""
    r = random.Random(3)
    out = [None, "", " \t\n", "a", "a " * 11, "a\n" * 12, "a b " * 700, "é ü é ü é ü é ü é ü é ü\x0bé"]
    for i in range(150):
        text = [r.choice("abcdefgh"[: r.randint(1, 8)]) for _ in range(r.randint(0, 60))]
        for _ in range(r.randint(0, 3)):
            loop = [r.choice("abcdefghijkl") for _ in range(r.randint(1, 25))]
            text += (loop * 9)[: r.randint(1, 9 * len(loop))] + [r.choice("abc") for _ in range(r.randint(0, 9))]
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("least", [12, 5])
def test_runs_match_brute_force(spark, least):
    texts = made_up_texts()
    rows = [(i if i % 7 else None, t, i, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, runs string").repartition(3)
    got = {r.row.n: ([tuple(x) for x in r.runs], r.collapsed, r.n_words, r.row.runs)
           for r in collapse_runs(docs, least).collect()}
    want = {}
    for i, t in enumerate(texts):
        x = (t or "").split()
        runs = brute(x, least)
        want[i] = (runs, collapsed(x, runs), len(x), "kept")
    assert got == want
    assert sum(len(w[0]) > 1 for w in want.values()) > 20


def test_long_loops_stay_fast():
    """Twenty thousand equal words, and as many in a long loop."""
    raw = np.frombuffer(b"x " * 20_000 + b"".join(b"w%d " % (i % 6_000) for i in range(20_000)), np.uint8)
    offsets = np.array([0, 40_000, len(raw)])
    names, _, _, by_row = words(raw, offsets)
    found = runs_of_rows(names, by_row, 12)
    assert {k: v.tolist() for k, v in found.items()} == {0: [[0, 20_000, 1]], 1: [[0, 20_000, 6_000]]}


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
