"""Repeated passages against a brute-force count of every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import arrays, repeats
from rentlens.llm.byte_repeats import remove_repeated_bytes
from rentlens.llm.word_repeats import remove_repeated_words


def brute(items: list, length: int) -> list[list[bool]]:
    seen = Counter(tuple(x[i: i + length]) for x in items for i in range(len(x) - length + 1))
    out = []
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if seen[tuple(x[i: i + length])] > 1:
                gone[i: i + length] = [True] * length
        out.append(gone)
    return out


def made_up_texts() -> list[str | None]:
    """Random texts made for the test, with shared passages at odd places."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(60) for _ in range(4)]
    out = [None, "", " \n\t", "a" * 700, "ab" * 300, "x y " * 90, text(5)]
    for i in range(60):
        parts = [text(r.randint(0, 50))]
        for _ in range(r.randint(0, 3)):
            s = r.choice(shared)
            a = r.randint(0, 200)
            parts += [s[a: a + r.randint(20, 300)], text(r.randint(0, 20))]
        out.append("".join(parts))
    out += [out[10], out[11], out[11], text(5000) + shared[0]]
    near = out[-1].split(" ")
    for i in range(7, len(near), 41):
        near[i] = word()
    return [*out, " ".join(near)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i % 60 if i % 9 else None, t, i, "z") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, spans string").repartition(5), rows


@pytest.mark.parametrize("group", [4096, 2])
def test_bytes_match_brute_force(spark, docs, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    df, rows = docs
    raw = [list((t or "").encode()) for _, t, _, _ in rows]
    want = {}
    for (_, _, n, _), x, gone in zip(rows, raw, brute(raw, 200)):
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(x, gone) if not g)
        want[n] = (len(x), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    got = {r.row.n: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in remove_repeated_bytes(df).collect()}
    assert got == want
    assert any(0 < w[1] < w[0] for w in want.values())


def test_words_match_brute_force(spark, docs):
    df, rows = docs
    split = [(t or "").split() for _, t, _, _ in rows]
    want = {n: (len(x), sum(gone), " ".join(w for w, g in zip(x, gone) if not g))
            for (_, _, n, _), x, gone in zip(rows, split, brute(split, 35))}
    got = {r.row.n: (r.n_words, r.n_removed, r.kept.decode()) for r in remove_repeated_words(df).collect()}
    assert got == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_words(empty).count() == 0


def test_names_of_long_windows_come_from_one_pass(monkeypatch):
    """Equal windows have equal names wherever they start, without naming shorter ones first."""
    x = arrays.BYTE_NAMES[np.frombuffer(b"abcab" * 60 + b"x" + b"abcab" * 60, np.uint8)]
    monkeypatch.setattr(arrays, "pair_names", None)
    for length in (1, 7, 200):
        names = arrays.running_names(x, length).tolist()
        windows = [x[i: i + length].tobytes() for i in range(len(x) - length + 1)]
        assert len(set(zip(names, windows))) == len(set(names)) == len(set(windows))
    assert not len(arrays.running_names(x[:3], 4))


def test_spans_join_within_their_row_only():
    span = lambda a, b: a * repeats.WIDTH + b - a
    rows = [None, [span(5, 9), span(0, 5), span(20, 30), span(22, 25)], [], [span(0, 4)], [span(40, 41), span(0, 3)]]
    want = [[], [(0, 9), (20, 30)], [], [(0, 4)], [(0, 3), (40, 41)]]
    column = pa.array(rows, pa.list_(pa.int64()))
    assert repeats.merged(column) == want
    assert repeats.merged(column.slice(3)) == want[3:]
    assert repeats.merged(column.slice(0, 0)) == []


def test_few_texts_are_unpacked_at_once():
    batch = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(2500)]})
    parts = list(repeats.packed(iter([batch])))
    assert max(p.num_rows for p in parts) <= 1000
    assert [t for p in parts for t in repeats.unpacked(p.column("text")).to_pylist()] == [b"%d" % i for i in range(2500)]


def test_parts_of_a_repeated_context_are_left_out(spark):
    """Context 5 is found three times and 6 once; both have two parts that other contexts share."""
    contexts = spark.createDataFrame([(1, 5, 3, 7 * 4096 + 9), (1, 6, 1, 9)], "anchor long, context long, n long, place long")
    part = spark.createDataFrame(
        [(1, c, a, a + 1) for c in (5, 6) for a in (0, 4)], "anchor long, context long, a long, b long")
    found = repeats._repeated_windows(contexts, part)
    assert sorted(map(tuple, found.collect())) == [(1, 5, 0, 8), (1, 6, 0, 1), (1, 6, 4, 5)]
