"""Near-duplicate groups against every pair compared in full."""

import random
import zlib

import pytest

from rentlens.llm import near_duplicates as near_duplicates_module
from rentlens.llm.components import components
from rentlens.llm.near_duplicates import drop_near_duplicates, near_duplicates


def made_up_copies() -> list[str | None]:
    """Texts made for the test: originals, lightly and heavily edited copies, odd rows."""
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(1, 4)))
    out = [None, None, "", "  ", "word", "Word", "two words", "TWO  words\n", "a a a a a", "a a a"]
    for edits, copies, n in [(0.02, 12, 150), (0.05, 40, 120), (0.1, 20, 60), (0.08, 15, 9), (0.05, 10, 5)]:
        original = [word() for _ in range(n)]
        out += [" ".join(word() if r.random() < edits else w for w in original) for _ in range(copies)]
        if edits != 0.05:
            out.append(" ".join(original))
    return out + [" ".join(word() for _ in range(r.randint(1, 80))) for _ in range(60)]


def brute(texts: list[str | None], ids: list[int | None], size: int) -> list[tuple]:
    def shingles(t: str | None) -> set:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split()
        return {tuple(w[i: i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    sets = [shingles(t) for t in texts]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    least = {x: min((i for i, y in zip(ids, root) if y == x and i is not None), default=None) for x in root}
    return [(i, len(s), least[x], i == least[x]) for i, s, x in zip(ids, sets, root)]


@pytest.mark.parametrize("part", [2000, 3])
def test_groups_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates_module, "PART", part)
    texts = made_up_copies()
    ids = [None if i == 20 else (i * 7919) % 1009 for i in range(len(texts))]
    df = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4)
    key = lambda r: (r[0] is None, r[0] or 0)
    for size in (2, 5):
        got = near_duplicates(df, size=size).select("doc", "n_shingles", "component_id", "kept").collect()
        assert sorted(map(tuple, got), key=key) == sorted(brute(texts, ids, size), key=key)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(90)] + [(200, 201)], "a long, b long")
    got = dict(map(tuple, components(edges).collect()))
    assert got == {**{i: 0 for i in range(91)}, 200: 200, 201: 200}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def same_checksum() -> tuple[str, str]:
    """Two different made-up texts of many words whose crc32 is the same."""
    seen, r = {}, random.Random(5)
    while True:
        text = " ".join(str(r.getrandbits(30)) for _ in range(8))
        if (old := seen.setdefault(zlib.crc32(text.encode()), text)) != text:
            return old, text


def test_dropping_keeps_columns_and_other_texts(spark):
    """Rows without an id whose checksums agree, text ids, and columns named like inner ones."""
    a, b = same_checksum()
    rows = [(None, a, 1, 2, "x"), (None, a, 1, 2, "x"), (None, b, 3, 4, "y"), (None, None, 5, 6, "z"),
            (None, None, 5, 6, "z"), ("a-1", "one two three four five six", 7, 8, "v"),
            ("a-2", "one two three four five six", 9, 10, "w")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, _id int, check int, id string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, rows[1:6]))
