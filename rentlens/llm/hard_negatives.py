"""Mine hard negatives: vectors nearly as close to an anchor as its positives, but of another label.

An inverted multi-index cuts each vector into two halves and gives each half the nearest
word of its own small codebook; the pair of words names a cell.  A cell's best possible
score with an anchor is the sum of two half scores, each at most that of the codebook word
plus the anchor's length times the word's radius.  A heap walks through the cells in
descending order of that bound (the multi-sequence algorithm) and stops once nothing left
can change the answer, so results are exact.

Rows are dealt over blocks of bounded size with an index each; anchors visit all blocks in
groups of bounded size, and the best finds of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rentlens.llm.samples import hash_share
from rentlens.llm.vectors import is_finite, matrix
from rentlens.session import materialize

#: Words of each codebook, and rows from which they are learned.
WORDS, SAMPLE = 16, 4096
#: Rows in a block and anchors in a group, on average.
BLOCK, GROUP = 16384, 512
#: Cells visited between two looks at whether the search may end.
PACE = 16


def _codebook(half: np.ndarray) -> np.ndarray:
    """Centres of a few rounds of k-means, started from rows spread over the sample."""
    centres = half[np.linspace(0, len(half) - 1, min(WORDS, len(half))).astype(int)]
    for _ in range(8):
        word = _nearest(half, centres)
        centres = np.stack([half[word == k].mean(0) if (word == k).any() else c for k, c in enumerate(centres)])
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * half @ centres.T, axis=1)


class _MultiIndex:
    """Rows of one block, ordered by cell; ``anchors`` are those that will be searched for."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, books: list[np.ndarray],
                 anchors: np.ndarray | None = None):
        self.cut = books[0].shape[1]
        self.books, words, self.radii = books, [], []
        for half, book in zip((rows[:, :self.cut], rows[:, self.cut:]), books):
            word = _nearest(half, book)
            far = np.zeros(len(book))
            np.maximum.at(far, word, np.sqrt(((half - book[word]) ** 2).sum(1)))
            words.append(word)
            self.radii.append(far)
        cell = words[0] * len(books[1]) + words[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()
        # Sums of integers are exact in floats as long as the longest vector's square fits.
        top = max((v ** 2).sum(1).max(initial=0) for v in (rows, rows[:0] if anchors is None else anchors))
        self.type = np.float32 if top < 2**24 else np.float64 if top < 2**53 else np.int64
        self.rows = rows[order].astype(self.type)

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, last row + 1) of all cells with rows, best bound first."""
        bounds, orders = [], []
        for half, book, far in zip((anchor[:self.cut], anchor[self.cut:]), self.books, self.radii):
            bound = book @ half + np.sqrt((half ** 2).sum()) * far
            order = np.argsort(-bound)
            bounds.append(bound[order].tolist())
            orders.append(order.tolist())
        (one, two), (first, second) = bounds, orders
        heap = [(-one[0] - two[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(two):
                heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
            cell = first[i] * len(two) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]

    def search(self, anchor: np.ndarray, useful: Callable, settled: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores seen until ``settled(rows, scores, bound)``; only ``useful`` rows are kept."""
        exact, slack = anchor.astype(self.type), 1 + 1e-9 * np.abs(anchor).sum() ** 2
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        fresh = []
        for step, (bound, a, b) in enumerate(self.cells(anchor), 1):
            if step % PACE == 0:
                rows, scores = self._add(rows, scores, fresh, useful)
                fresh = []
                if settled(rows, scores, bound + slack):
                    return rows, scores
            fresh.append((a, b, self.rows[a:b] @ exact))
        return self._add(rows, scores, fresh, useful)

    def _add(self, rows, scores, fresh, useful):
        if not fresh:
            return rows, scores
        at = np.concatenate([np.arange(a, b) for a, b, _ in fresh])
        new = np.concatenate([s for _, _, s in fresh]).astype(np.int64)
        good = useful(self.labels[at], self.ids[at], new)
        return np.concatenate([rows, at[good]]), np.concatenate([scores, new[good]])


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= edge)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def _positives(books: list[np.ndarray], k: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and anchors.num_rows:
            sought = matrix(anchors["v"])
            index = _MultiIndex(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["v"]), books, sought)
            for name, label, v in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), sought):
                at, scores = index.search(
                    v, lambda labels, ids, _: (labels == label) & (ids != name),
                    lambda _, s, bound: len(s) >= k and np.partition(s, len(s) - k)[len(s) - k] > bound)
                best = _first(index.ids[at], scores, k)
                out += [(name, i, s) for i, s in zip(index.ids[at[best]].tolist(), scores[best].tolist())]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(
            ("anchor_id", "positive_id", "positive_score"), zip(*out) if out else [[]] * 3)})
    return find


def _negatives(books: list[np.ndarray], k: int, low: int, high: int):
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and anchors.num_rows:
            sought = matrix(anchors["v"])
            index = _MultiIndex(rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["v"]), books, sought)
            for name, label, v, pairs in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(),
                                             sought, anchors["positives"].to_pylist()):
                # Whole scores between low and high percent of the positive's.
                spans = {p["positive_score"]: (-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100)
                         for p in pairs}
                spans = {p: s for p, s in spans.items() if s[0] <= s[1]}
                if not spans:
                    continue
                least, most = min(a for a, _ in spans.values()), max(b for _, b in spans.values())

                def settled(_, scores, bound):
                    for a, b in spans.values():
                        if bound >= a and np.count_nonzero((scores > bound) & (scores <= b)) < k:
                            return False
                    return True

                at, scores = index.search(
                    v, lambda labels, _, s: (labels != label) & (s >= least) & (s <= most), settled)
                for p in pairs:
                    if p["positive_score"] not in spans:
                        continue
                    a, b = spans[p["positive_score"]]
                    within = np.flatnonzero((scores >= a) & (scores <= b))
                    best = within[_first(index.ids[at[within]], scores[within], k)]
                    out += [(name, p["positive_id"], i, p["positive_score"], s)
                            for i, s in zip(index.ids[at[best]].tolist(), scores[best].tolist())]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(
            ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"),
            zip(*out) if out else [[]] * 5)})
    return find


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a band of scores.

    Components become ``floor(scale * x)``; a score is the whole inner product, and equal
    scores are ordered by id.  The positives of an anchor are its ``positives`` best other
    rows of the same label.  A negative's score lies between ``low`` and ``high`` percent
    of the positive's.  Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score); an anchor without positives, or a positive without negatives, has no row.

    Rows take no part without id, label or vector, or if a component is null or not finite.
    Of rows that share an id, the one with the smallest label and vector counts.  Vectors
    must have one length, and scores must fit into 64 bits.  An empty table gives no rows.
    """
    column = lambda name: F.col(f"`{name}`")
    rows = vectors.select(
        column(id_col).cast("long").alias("id"), column(label_col).cast("long").alias("label"),
        column(vector_col).alias("v"), is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite("v"))
    whole = F.transform("v", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", whole.alias("v"), "is_anchor")).alias("row"))
    rows = materialize(rows.select("id", "row.*"))
    n, queries = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    sample = matrix(rows.where(hash_share("id", SAMPLE, n)).select("v").toArrow()["v"])
    cut = max(1, sample.shape[1] // 2)
    books = [_codebook(half) if len(half) else np.zeros((1, half.shape[1])) for half in (sample[:, :cut], sample[:, cut:])]

    blocks, groups = -(-n // BLOCK) or 1, -(-queries // GROUP) or 1
    # Both sides need keys of one type, or equal keys are dealt to different tasks.
    deal = lambda df, own, count, other, many: df.select(
        "*", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(many - 1))).alias(other)).groupBy("block", "group")
    dealt = lambda: deal(rows.select("id", "label", "v"), "block", blocks, "group", groups)
    anchors = rows.where("is_anchor").select("id", "label", "v")

    best = lambda keys, score, other: F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(score), other))
    found = dealt().cogroup(deal(anchors, "group", groups, "block", blocks)).applyInArrow(
        _positives(books, positives), "anchor_id long, positive_id long, positive_score long")
    found = found.withColumn("rank", best(["anchor_id"], "positive_score", "positive_id")).where(f"rank <= {positives}")
    pairs = found.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(pairs, "id"))
    found = dealt().cogroup(deal(anchors, "group", groups, "block", blocks)).applyInArrow(
        _negatives(books, negatives, low, high),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    rank = best(["anchor_id", "positive_id"], "negative_score", "negative_id")
    return found.withColumn("rank", rank).where(f"rank <= {negatives}").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
