"""Agreement of fingerprints against generalised Jaccard similarity."""

import random
from collections import Counter

from pyspark.sql import functions as F

from rentlens.llm.fingerprints import SAMPLES, fingerprint_pairs, fingerprints, likeness


def test_agreement_follows_similarity(spark):
    """Pairs of texts made up for the test share more and more of their words."""
    r = random.Random(2)
    word = lambda: str(r.randint(0, 400))
    pairs, want = [], {}
    for i in range(400):
        a = [word() for _ in range(r.randint(20, 120))]
        b = [w if r.random() < i / 400 else word() for w in a]
        x, y = Counter(a), Counter(b)
        want[i] = sum((x & y).values()) / sum((x | y).values())
        pairs.append((i, " ".join(a), " \n".join(b)))
    df = spark.createDataFrame(pairs, "i int, a string, b string")
    a = fingerprints(df, ["i"], "a")
    b = fingerprints(df, ["i"], "b").withColumnRenamed("fingerprint", "other")
    got = {x.i: x.like for x in a.join(b, "i").withColumn("like", likeness("fingerprint", "other")).collect()}
    assert len(got) == 400
    for low in range(0, 400, 100):
        part = range(low, low + 100)
        gap = sum(got[i] - want[i] for i in part) / 100
        assert abs(gap) < 4 * 0.5 / (SAMPLES * 100) ** 0.5
    assert sum((got[i] - want[i]) ** 2 for i in got) / 400 < 0.25 / SAMPLES


def test_odd_texts(spark):
    rows = [(1, None), (1, None), (2, ""), (3, " \t"), (None, "a b"), (None, "a b"), (4, "b  a"), (5, "a " * 90000 + "b")]
    df = spark.createDataFrame(rows, "k int, text string")
    got = fingerprints(df, ["k"]).groupBy("k").agg(F.count("*"), F.min("fingerprint")).collect()
    count, name = {r[0]: r[1] for r in got}, {r[0]: r[2] for r in got}
    assert count == {1: 2, 2: 1, 3: 1, None: 2, 4: 1, 5: 1}
    assert name[1] == name[2] == name[3] != name[4] == name[None]
    assert all(len(v) == 4 * SAMPLES for v in name.values())
    assert fingerprints(df.limit(0), ["k"]).count() == 0


def test_pairs_equal_single_fingerprints(spark):
    """Made-up texts that share words with equal and with other weights."""
    r = random.Random(4)
    text = lambda: " ".join(r.choice("abcdefghij") * r.randint(1, 3) for _ in range(r.randint(0, 30)))
    rows = [(i, text(), text()) for i in range(200)] + [(200, None, "a"), (201, "", None), (1, "a b", "a b"), (1, "a b", "a b")]
    df = spark.createDataFrame(rows, "k int, a string, b string")
    pairs = fingerprint_pairs(df, ["k"], "a", "b").collect()
    for column, name in (("a", "first"), ("b", "second")):
        single = [tuple(x) for x in fingerprints(df, ["k"], column).collect()]
        assert sorted(single) == sorted((p.k, p[name]) for p in pairs)
