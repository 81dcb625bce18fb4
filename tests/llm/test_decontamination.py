"""Benchmark leaks: planted items, reworded ones, and clean documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import decontamination
from rentlens.llm.decontamination import benchmark_leaks, common_subsequence


def test_common_subsequence_matches_the_table():
    r = random.Random(0)
    for _ in range(50):
        a, b = ([r.randint(0, 5) for _ in range(r.randint(1, 90))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert common_subsequence(np.array(a), np.array(b)) == best[-1][-1]


def test_planted_items_are_found(spark):
    """All texts are made up for the test; every third document holds an item."""
    r = random.Random(8)
    lexicon = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(3000)]
    weights = [1 / (i + 1) for i in range(len(lexicon))]
    text = lambda n: " ".join(r.choices(lexicon, weights, k=n))
    items = [(i, text(r.randint(14, 70))) for i in range(30)] + [(98, None), (99, " ")]
    docs, want = [], set()
    for d in range(150):
        parts = [text(r.randint(0, 200)), text(r.randint(0, 200))]
        if d % 3 == 0:
            item, words = items[d % 30][0], items[d % 30][1].split()
            if d % 2:  # reworded: some words changed, others in capitals
                words = [r.choice(lexicon) if r.random() < 0.12 else w.title() + "," for w in words]
            parts.insert(1, " ".join(words))
            want.add((d, item))
        docs.append((d, " ".join(parts), "x"))
    docs += [(900, None, None), (901, "", None), (902, "one", None), (None, items[0][1], None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, doc string").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(x.doc, x.item_id) for x in benchmark_leaks(df, bench).collect()}
    assert got == want | {(None, 0)}
    assert benchmark_leaks(df, bench.limit(0)).count() == 0
    assert benchmark_leaks(df.limit(0), bench).count() == 0


def _made_up(r: random.Random, words: int) -> str:
    return " ".join("".join(r.choice("abcdefghij") for _ in range(8)) for _ in range(words))


def test_copy_is_found_beside_a_short_quote(spark):
    """Made-up texts that quote 16 words of an item first and hold all of it further on."""
    r = random.Random(5)
    items = [(i, _made_up(r, 40)) for i in range(20)]
    docs = [(i, " ".join([_made_up(r, 40), *t.split()[:16], _made_up(r, 122), t, _made_up(r, 31)])) for i, t in items]
    leaks = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(x.doc, x.item_id, x.overlap) for x in leaks.collect()} == {(i, i, 1.0) for i, _ in items}


@pytest.mark.parametrize("length, new, put", [(16, 0, 12), (40, 0, 16), (40, 12, 0), (40, 16, 0)])
def test_items_with_many_new_words_are_found(spark, length, new, put):
    """Made-up items with words replaced, or put between, that no item has; their last five words are the answer."""
    r = random.Random(6)
    items, docs = [(i, _made_up(r, length)) for i in range(30)], []
    for i, text in items:
        words = text.split()
        for k in r.sample(range(length - 5), new):
            words[k] = _made_up(r, 1)
        for k in sorted(r.sample(range(1, length), put), reverse=True):
            words.insert(k, _made_up(r, 1))
        docs.append((i, " ".join([_made_up(r, 50), *words, _made_up(r, 50)])))
    common = [w for _, text in items for w in text.split()[:-5]]  # other documents use these words too
    docs += [(100 + i, " ".join(r.sample(common, len(common)))) for i in range(3)]
    leaks = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(x.doc, x.item_id) for x in leaks.collect()} == {(i, i) for i, _ in items}


def test_all_documents_shape_the_latent_space(spark, monkeypatch):
    """Made-up texts, more than a sample would hold."""
    r, seen = random.Random(7), []
    basis = decontamination.latent_basis
    monkeypatch.setattr(decontamination, "latent_basis", lambda rows, bench: seen.append(rows.count()) or basis(rows, bench))
    items = [(i, _made_up(r, 20)) for i in range(5)]
    docs = [(i, f"{_made_up(r, 9)} {items[i % 5][1] if i % 100 == 0 else ''}") for i in range(3000)]
    leaks = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert leaks.count() == 30 and seen == [3000]


def test_pairs_of_terms_give_the_product_of_the_passages(monkeypatch):
    """Made-up texts; pairs are counted once, whatever the number of products with a basis."""
    monkeypatch.setattr(decontamination, "PART", 7)
    monkeypatch.setattr(decontamination, "HELD", 50)
    r = random.Random(9)
    lexicon = _made_up(r, 12).split()
    bench = decontamination.Benchmark([1], [" ".join(lexicon[:9])])
    bench.weigh(np.arange(9), 20)
    texts = [" ".join(r.choices(lexicon, k=n)) for n in (0, 1, 15, 16, 17, 40, 333)]
    batch = pa.RecordBatch.from_pydict({"doc": range(len(texts)), "text": texts})
    rows = list(decontamination._number(bench)(iter([batch])))
    basis = np.random.default_rng(1).normal(size=(9, 4))
    want = np.zeros((9, 9))
    for _, terms, by_row in decontamination._numbered(bench, rows[0]):
        first, row = decontamination._passages(by_row, decontamination.PASSAGE)
        for i, end in zip(first, by_row[row + 1]):
            part = terms[i: min(i + decontamination.PASSAGE, end)]
            counts = np.bincount(part, minlength=10)[:9] * bench.weight[:-1]
            want += np.outer(counts, counts)
    pairs = decontamination._count_pairs(bench)(iter(rows))
    got = sum(decontamination._times(bench, p.column("pair").to_numpy(), p.column("n").to_numpy(), basis) for p in pairs)
    assert np.allclose(got, want @ basis)


def test_products_are_no_larger_than_the_pairs(spark):
    """However many partitions the pairs come in, each task's share of a product is as large as the vocabulary."""
    pairs = spark.range(1000).repartition(50)
    few = decontamination._in_few_tasks(pairs, 300)
    assert few.rdd.getNumPartitions() == 3 and few.count() == 1000
    assert decontamination._in_few_tasks(pairs.limit(0), 300).count() == 0
