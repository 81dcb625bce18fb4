"""Find benchmark items in a corpus, reworded ones included.

Benchmark and corpus are cut into passages of ``PASSAGE`` words, weighted by TF-IDF
over the benchmark's vocabulary.  A randomised singular value decomposition, whose
matrix products run as Spark aggregations over the terms that share passages, gives a latent
space in which passages are compared with the items by cosine.  Candidates are then checked on the words themselves:
a longest common subsequence must cover most of the item.  Unless the copy is near
verbatim, the item's answer, its rarest words, must be there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rentlens.llm.arrays import IS_MARK, blocks, words
from rentlens.session import materialize

PASSAGE, STRIDE = 16, 4
RANK, ROUNDS = 128, 2
COSINE = 0.55
#: Share of an item's words in order that needs no answer check.
NEAR_VERBATIM = 0.8
#: Passages handled at once, and pairs of terms that a task holds before it passes them on.
PART, HELD = 1 << 13, 1 << 20
BLOCK = 1 << 20


def _terms(raw: np.ndarray, offsets: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the vocabulary, its length for others, and offsets by row."""
    names, _, _, by_row = words(raw, offsets, lower=True, gaps=IS_MARK)
    at = np.minimum(np.searchsorted(vocabulary, names), max(len(vocabulary) - 1, 0))
    return np.where(vocabulary[at] == names, at, len(vocabulary)), by_row


def _passages(by_row: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """First words of all passages and their rows; the last one of a row ends with it."""
    counts = np.diff(by_row)
    n = np.where(counts > 0, np.maximum(-(-(counts - PASSAGE) // stride), 0) + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return by_row[row] + np.clip(step * stride, 0, np.maximum(counts[row] - PASSAGE, 0)), row


def _padded(terms: np.ndarray, first: np.ndarray, end: np.ndarray, none: int) -> np.ndarray:
    """Terms of each passage as one row of PASSAGE places."""
    at = first[:, None] + np.arange(PASSAGE)
    return np.where(at < end[:, None], np.append(terms, none)[np.minimum(at, len(terms))], none)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word of places at a time."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


class Benchmark:
    """The benchmark's words, weights and latent vectors, as tasks need them."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        rows = [(i, *block) for i, t in zip(ids, texts) for block in blocks(pa.array([t]))]
        self.words, self.ids = [], []
        for i, _, raw, offsets in rows:
            names = words(raw, offsets, lower=True, gaps=IS_MARK)[0]
            if len(names):
                self.ids.append(i), self.words.append(names)
        self.vocabulary = np.unique(np.concatenate(self.words)) if self.words else np.zeros(1, np.uint64)
        self.weight = np.ones(len(self.vocabulary) + 1)
        self.terms = [np.searchsorted(self.vocabulary, w) for w in self.words]
        self.kind = np.dtype(np.uint16 if len(self.vocabulary) < 1 << 16 else np.uint32)

    def weigh(self, containing: np.ndarray, documents: int) -> None:
        """Inverse document frequencies; words outside the vocabulary weigh as its median."""
        idf = np.log((documents + 1) / (containing + 0.5))
        self.weight = np.append(idf, np.median(idf)).clip(0.05)
        self.answers = [own[np.argsort(-idf[own], kind="stable")[:5]] for own in map(np.unique, self.terms)]

    def item_passages(self) -> tuple[np.ndarray, np.ndarray]:
        """Terms of the items' passages, and the item of each."""
        by_row = np.cumsum([0, *(len(t) for t in self.terms)])
        first, item = _passages(by_row)
        return _padded(np.concatenate(self.terms), first, by_row[item + 1], len(self.vocabulary)), item

    def project(self, passages: np.ndarray, basis: np.ndarray) -> np.ndarray:
        """Weighted term counts of passages times a basis over the vocabulary."""
        scaled = np.vstack([basis * self.weight[:-1, None], np.zeros((1, basis.shape[1]))]).astype(np.float32)
        out = np.zeros((len(passages), basis.shape[1]), np.float32)
        for k in range(PASSAGE):
            out += scaled[passages[:, k]]
        return out

    def settle(self, basis: np.ndarray) -> None:
        self.basis = basis.astype(np.float32)
        passages, self.item = self.item_passages()
        self.latent = self.project(passages, basis) / self.norm(passages)

    def norm(self, passages: np.ndarray) -> np.ndarray:
        """Length of the weighted term vectors, repeated words taken apart."""
        weight = np.append(self.weight, 0)
        return np.sqrt((weight[passages] ** 2).sum(axis=1, keepdims=True)).clip(1e-9)

    def covered(self, item: int, terms: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of an item's words that each stretch of terms holds, and whether half of its answer is there."""
        own, answer = self.terms[item], self.answers[item]
        at = terms[np.minimum(begins[:, None] + np.arange((ends - begins).max()), ends[:, None] - 1)]
        held, answered = np.zeros(len(begins), int), np.zeros(len(begins), int)
        # One bit for each word of the item, then one for each word of its answer.
        for words, total in ((own, held), (answer, answered)):
            for k in range(0, len(words), 64):
                bits = np.zeros(len(self.vocabulary) + 1, np.uint64)
                np.bitwise_or.at(bits, words[k: k + 64], np.uint64(1) << np.arange(len(words[k: k + 64]), dtype=np.uint64))
                total += np.bitwise_count(np.bitwise_or.reduce(bits[at], axis=1))
        return held / len(own), answered >= 0.5 * len(answer)

    def cosines(self, passages: np.ndarray) -> np.ndarray:
        """Best cosine, within the latent space, of each item (row) with each passage."""
        found = _unit(self.latent) @ _unit(self.project(passages, self.basis)).T
        return np.stack([part.max(axis=0) for part in np.split(found, np.flatnonzero(np.diff(self.item)) + 1)])


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _number(bench: Benchmark):
    """Documents with their words as places in the vocabulary, packed as bytes."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, raw, offsets in blocks(batch.column("text"), BLOCK):
                terms, by_row = _terms(raw, offsets, bench.vocabulary)
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(by_row) - 1, [
                    None, pa.py_buffer(by_row.astype(np.int64) * bench.kind.itemsize),
                    pa.py_buffer(terms.astype(bench.kind))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(begin, len(packed)), packed.cast(pa.binary())], names=["doc", "terms"])
    return number


def _numbered(bench: Benchmark, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, terms and offsets by row of each block of what :func:`_number` packed."""
    for begin, raw, offsets in blocks(batch.column("terms"), BLOCK):
        yield begin, raw.view(bench.kind), offsets // bench.kind.itemsize


def _containing(bench: Benchmark):
    """Documents that contain each term, and all documents under the next number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(bench.vocabulary) + 1
        total, documents = np.zeros(size, np.int64), 0
        for batch in batches:
            documents += batch.num_rows
            for _, terms, by_row in _numbered(bench, batch):
                keys = np.sort(np.repeat(np.arange(len(by_row) - 1) * size, np.diff(by_row)) + terms)
                lead = np.ones(len(keys), bool)
                lead[1:] = keys[1:] != keys[:-1]
                total += np.bincount(keys[lead] % size, minlength=size)
        total[-1] = documents
        yield pa.RecordBatch.from_pydict({"term": np.arange(size), "n": total})
    return count


def _pairs(bench: Benchmark, terms: np.ndarray, by_row: np.ndarray, stride: int = PASSAGE,
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of terms that share a passage, as one number each, and how often they do.

    The lower term comes first.  A pair of different places counts twice, once for each order.
    """
    size = len(bench.vocabulary)
    first, row = _passages(by_row, stride)
    for part in np.array_split(np.arange(len(first)), len(first) // PART + 1):
        passages = _padded(terms, first[part], by_row[row[part] + 1], size)
        passage, place = np.nonzero(passages < size)
        term = passages[passage, place].astype(np.int64)
        found = []
        for k in range(1, PASSAGE):
            at = np.flatnonzero(passage[k:] == passage[:-k])
            found.append(np.minimum(term[at], term[at + k]) * size + np.maximum(term[at], term[at + k]))
        keys = np.sort(np.concatenate(found))
        lead = np.flatnonzero(np.diff(keys, prepend=-1))
        yield keys[lead], 2 * np.diff(np.append(lead, len(keys)))
        alone = np.bincount(term, minlength=size)
        used = np.flatnonzero(alone)
        yield used * (size + 1), alone[used]


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of pairs, each once, with their counts added up."""
    keys, n = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    lead = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[lead], np.add.reduceat(n, lead) if len(lead) else n


def _count_pairs(bench: Benchmark):
    """One task's share of A'A, A being the matrix of term counts of corpus passages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        emit = lambda keys, n: pa.RecordBatch.from_pydict({"pair": keys, "n": n})
        for batch in batches:
            for _, terms, by_row in _numbered(bench, batch):
                for part in _pairs(bench, terms, by_row):
                    held.append(part)
                    size += len(part[0])
                    if size > 2 * HELD:
                        held = [_summed(held)]
                        size = len(held[0][0])
                        if size > HELD:
                            yield emit(*held[0])
                            held, size = [], 0
        if held:
            yield emit(*_summed(held))
    return count


def _times(bench: Benchmark, keys: np.ndarray, n: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The part of A'A that the pairs hold, its terms weighted, times a basis over the vocabulary."""
    out = np.zeros(basis.shape)
    low, high = np.divmod(keys, len(basis))
    value = 0.5 * n * bench.weight[low] * bench.weight[high]
    for to, by in ((low, high), (high, low)):
        order = np.argsort(to, kind="stable")
        ends = np.searchsorted(to[order], np.arange(len(basis) + 1))
        by, weight = by[order], value[order]
        for term in np.flatnonzero(np.diff(ends)).tolist():
            part = slice(ends[term], ends[term + 1])
            out[term] += weight[part] @ basis[by[part]]
    return out


def _columns(basis: np.ndarray) -> list[str]:
    return [f"v{i}" for i in range(basis.shape[1])]


def _product(bench: Benchmark, basis: np.ndarray):
    """One task's share of A'A times a basis, from the counted pairs."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(basis.shape), []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if held and (batch is None or sum(b.num_rows for b in held) > HELD):
                table, held = pa.Table.from_batches(held), []
                total += _times(bench, table.column("pair").to_numpy(), table.column("n").to_numpy(), basis)
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(c) for c in total[used].T)], names=["term", *_columns(basis)])
    return multiply


def _in_few_tasks(pairs: DataFrame, values: int) -> DataFrame:
    """The pairs in as many tasks as results of ``values`` numbers each that are no larger than the pairs."""
    return pairs.coalesce(max(pairs.count() // values, 1))


def latent_basis(rows: DataFrame, bench: Benchmark) -> np.ndarray:
    """Leading right singular vectors of the passages of ``rows`` and of the benchmark.

    Spark counts once which terms share passages; every round then reads these counts, whose
    number is bounded by the vocabulary, instead of the texts.
    """
    size = len(bench.vocabulary)
    rank = min(RANK, size)
    basis = np.linalg.qr(np.random.default_rng(4).normal(size=(size, rank)))[0]
    by_item = np.cumsum([0, *map(len, bench.terms)])
    own = _summed(list(_pairs(bench, np.concatenate(bench.terms), by_item, STRIDE)))
    pairs = materialize(rows.select("terms").mapInArrow(_count_pairs(bench), "pair long, n long")
                        .groupBy("pair").agg(F.sum("n").alias("n")))
    # Every task returns up to one row of the product for each term.
    pairs = _in_few_tasks(pairs, size * rank)
    for _ in range(ROUNDS):
        columns = _columns(basis)
        found = (pairs.mapInArrow(_product(bench, basis), "term long, " + ", ".join(f"{c} double" for c in columns))
                 .groupBy("term").agg(*[F.sum(c).alias(c) for c in columns]).toPandas())
        total = np.zeros((size, rank))
        total[found.term.to_numpy(np.int64)] = found[columns].to_numpy(np.float64)
        # Documents and benchmark count alike, so that no corpus is too large for the items to show.
        mine = _times(bench, *own, basis)
        total = total / max(np.linalg.norm(total), 1e-9) + mine / np.linalg.norm(mine)
        basis = np.linalg.qr(total)[0]
    return basis


def _search(bench: Benchmark, least_overlap: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = len(bench.vocabulary)
        energy = np.append(bench.weight[:-1] ** 2, 0)
        for batch in batches:
            out = []
            for begin, terms, by_row in _numbered(bench, batch):
                first, row = _passages(by_row)
                end = np.minimum(first + PASSAGE, by_row[row + 1])
                # With all its words counted, no passage with less of its weight inside the
                # vocabulary comes as near to an item.
                inside = np.concatenate([[0], np.cumsum(energy[terms])])
                whole = np.concatenate([[0], np.cumsum(bench.weight[terms] ** 2)])
                near = np.flatnonzero(inside[end] - inside[first] > COSINE**2 * (whole[end] - whole[first]))
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for part in np.array_split(near, len(near) // 4096 + 1):
                    cosines = bench.cosines(_padded(terms, first[part], end[part], none))
                    for item in np.flatnonzero(cosines.max(axis=1, initial=0) >= COSINE).tolist():
                        close = np.flatnonzero(cosines[item] >= COSINE)
                        own, at = bench.terms[item], part[close]
                        begins = np.maximum(by_row[row[at]], first[at] - len(own))
                        ends = np.minimum(by_row[row[at] + 1], first[at] + PASSAGE + len(own))
                        covered, answered = bench.covered(item, terms, begins, ends)
                        # No more words can be in order than are there at all.
                        for i in np.flatnonzero(covered >= np.where(answered, least_overlap, NEAR_VERBATIM)).tolist():
                            overlap = common_subsequence(own, terms[begins[i]: ends[i]]) / len(own)
                            if overlap >= (least_overlap if answered[i] else NEAR_VERBATIM):
                                key = int(row[at[i]]), item
                                best[key] = max(best.get(key, (0.0, 0.0)), (overlap, float(cosines[item, close[i]])))
                out += [(begin + r, bench.ids[item], cosine, overlap)
                        for (r, item), (overlap, cosine) in sorted(best.items())]
            rows, *columns = zip(*out) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.float64(), pa.float64())))],
                names=["doc", "item_id", "cosine", "overlap"])
    return search


def read_benchmark(benchmark: DataFrame) -> Benchmark:
    """The items of ``benchmark`` (item_id, text), collected: it is small beside any corpus."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct().collect()
    items.sort()
    return Benchmark([r.item_id for r in items], [r.text for r in items])


def fit_benchmark(rows: DataFrame, bench: Benchmark) -> None:
    """Take weights and latent space from column terms of all documents."""
    found = (rows.select("terms").mapInArrow(_containing(bench), "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").toPandas())
    counts = found.n.to_numpy(np.int64) if len(found) else np.zeros(len(bench.vocabulary) + 1, np.int64)
    bench.weigh(counts[:-1], int(counts[-1]))
    bench.settle(latent_basis(rows, bench))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_overlap: float = 0.6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, item_id, cosine, overlap) for each document that holds a benchmark item.

    ``overlap`` is the share of the item's words found in order.  Clean documents and
    null or empty texts have no row; a document may have several items, and an item id
    with several texts counts for each.  Words are compared in lower case without marks.
    """
    bench = read_benchmark(benchmark)
    doc = f"doc {docs.schema[id_col].dataType.simpleString()}"
    if not bench.ids:
        return docs.sparkSession.createDataFrame([], f"{doc}, item_id long, cosine double, overlap double")
    rows = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    rows = materialize(rows.mapInArrow(_number(bench), f"{doc}, terms binary"))
    fit_benchmark(rows, bench)
    return rows.mapInArrow(_search(bench, least_overlap), f"{doc}, item_id long, cosine double, overlap double")


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return benchmark_leaks(docs, benchmark).withColumnRenamed("doc", "doc_id")
