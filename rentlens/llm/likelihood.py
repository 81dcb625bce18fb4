"""Log likelihood of texts under a hidden Markov language model.

Every word belongs to a class: the most frequent words have one each, the others share
classes by their ending.  Latent states emit classes and a class emits its words by their
smoothed counts over the whole corpus, so the model splits into two parts.  The states are
trained by Baum-Welch, whose expected counts are summed over partitions: every round goes
over all training texts.  A scaled forward recursion gives the exact likelihood of a
text's classes.  The counts of frequent words travel with the model; those of all others
are joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from rentlens.llm.arrays import LOWER, blocks, words
from rentlens.llm.repeats import row_key
from rentlens.session import materialize

STATES, OWN_CLASS, ENDINGS = 8, 2000, 512
CLASSES = OWN_CLASS + ENDINGS + 1
#: Words whose counts travel with the model; a bound on its size, not on the vocabulary.
CARRIED = 1 << 17
#: Most rounds of Baum-Welch, and the least gain in log likelihood a token that calls for another.
ROUNDS, GAIN = 13, 0.001
END = np.uint64(1)  # stands for the end of a text among word names
#: Bytes of text that are handled together when texts are scored, and in training.
BLOCK, TRAINING_BLOCK = 1 << 22, 1 << 23


def _tokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names and shared classes of a block's words with one end per row; offsets by row."""
    names, first, end, by_row = words(raw, offsets, lower=True)
    if len(names):
        low = LOWER[raw].astype(np.int64)
        last = [np.where(end - k >= first, low[np.maximum(end - k, 0)], 0) for k in (1, 2, 3)]
        ending = (last[0] * 31 + last[1] * 1009 + last[2] * 40503) % ENDINGS
    else:
        ending = np.zeros(0, np.int64)
    at = by_row[1:]
    return (np.insert(names, at, END), np.insert(OWN_CLASS + ending, at, CLASSES - 1),
            by_row + np.arange(len(by_row)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, raw, offsets in blocks(batch.column("text"), BLOCK):
            names, kinds, _ = _tokens(raw, offsets)
            names, first, n = np.unique(names, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": names.view(np.int64), "kind": kinds[first], "n": n})


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, kind, n): how often each word, named by 64 bits, occurs in column text."""
    return (texts.select("text").mapInArrow(_count, "word long, kind long, n long")
            .groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n")))


def by_step(kinds: np.ndarray, by_row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes ordered by place in their row, rows with a class at each place, order of rows.

    All rows then advance together, longest first, and each step reads one stretch.
    """
    lengths = np.diff(by_row)
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), "left")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    place = np.arange(len(kinds)) - np.repeat(by_row[:-1], lengths)
    codes = np.empty(len(kinds), kinds.dtype)
    codes[(np.cumsum(active) - active)[place] + np.repeat(rank, lengths)] = kinds
    return codes, active, order


class HiddenMarkovModel:
    """Start, transition and emission probabilities of latent states over word classes."""

    def __init__(self, mass: np.ndarray) -> None:
        r = np.random.default_rng(3)
        self.prior = mass / mass.sum()
        self.start = np.full(STATES, 1 / STATES)
        self.move = np.full((STATES, STATES), 0.05 / (STATES - 1))
        np.fill_diagonal(self.move, 0.95)
        emit = self.prior[:, None] * np.exp(0.5 * r.normal(size=(len(mass), STATES)))
        self.emit = emit / emit.sum(axis=0)

    def _forward(self, codes: np.ndarray, active: np.ndarray, keep: bool = False) -> tuple:
        """Natural log likelihood of each row, or with ``keep`` all state chances and scales.

        A table has a line for each state: steps along the many texts are faster than along the few states.
        """
        total = np.zeros(0 if keep else int(active.max(initial=0)))
        alphas, scales = (np.empty((STATES, len(codes))), np.empty(len(codes))) if keep else (None, None)
        emit, move = np.ascontiguousarray(self.emit.T), np.ascontiguousarray(self.move.T)
        a, at = np.repeat(self.start[:, None], int(active.max(initial=0)), axis=1), 0
        for n in active.tolist():
            ahead = emit.take(codes[at: at + n], axis=1)
            ahead *= move @ a[:, :n] if at else a[:, :n]
            a, scale = ahead, np.add.reduce(ahead, axis=0)
            a /= scale
            if keep:
                alphas[:, at: at + n], scales[at: at + n] = a, scale
            else:
                total[:n] += np.log(scale)
            at += n
        return total, alphas, scales

    def forward(self, kinds: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        """Natural log likelihood of each row of classes."""
        codes, active, order = by_step(kinds, by_row)
        out = np.zeros(len(order))
        found = self._forward(codes, active)[0]
        out[order[: len(found)]] = found
        return out

    def counts(self, codes: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, float]:
        """Expected starts, moves and emissions, below each other, and the log likelihood."""
        codes = codes.astype(np.intp)  # once, not at every step
        _, alphas, scales = self._forward(codes, active, keep=True)
        emit = np.ascontiguousarray(self.emit.T)
        moves, b, more, at = np.zeros((STATES, STATES)), np.ones((STATES, 0)), 0, len(codes)
        for n in active[::-1].tolist():
            after, at = at, at - n
            now = np.ones((STATES, n))
            if more:
                ahead = emit.take(codes[after: after + more], axis=1)
                ahead *= b
                ahead /= scales[after: after + more]
                moves += alphas[:, at: at + more] @ ahead.T
                now[:, :more] = self.move @ ahead
                alphas[:, after: after + more] *= b  # the chance of each state given the whole row
            b, more = now, n
        alphas[:, :more] *= b
        emits = np.stack([np.bincount(codes, a, CLASSES) for a in alphas], axis=1)
        return np.vstack([alphas[:, :more].sum(axis=1), moves * self.move, emits]), float(np.log(scales).sum())

    def expected(self, kinds: np.ndarray, by_row: np.ndarray) -> np.ndarray:
        """Expected counts of rows of classes."""
        return self.counts(*by_step(kinds, by_row)[:2])[0]

    def learn(self, table: np.ndarray) -> None:
        """Take over expected counts, smoothed a little towards the class shares."""
        starts, moves, emits = table[0] + 0.1, table[1: STATES + 1] + 0.1, table[STATES + 1:] + self.prior[:, None] * 50
        self.start = starts / starts.sum()
        self.move = moves / moves.sum(axis=1, keepdims=True)
        self.emit = emits / emits.sum(axis=0)


class LanguageModel:
    """Counts of frequent words, class totals, and the latent states."""

    def __init__(self, counts: DataFrame) -> None:
        self.tokens, self.types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        # Words from a least count upwards, so that no more than CARRIED come to the driver.
        size = F.floor(F.log("n") * 50)
        sizes = counts.groupBy(size.alias("size")).count().toPandas().sort_values("size", ascending=False)
        fits = sizes["size"][sizes["count"].cumsum() <= CARRIED]
        top = counts.where(size >= int(fits.min()) if len(fits) else F.lit(False)).toPandas()
        top = top.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        shared, n = top.kind.to_numpy(np.int64), top.n.to_numpy(np.int64)
        own = (np.arange(len(top)) < OWN_CLASS) & (shared != CLASSES - 1)
        kind = np.where(own, np.arange(len(top)), shared)
        # Each class holds its known words, by count plus one, and one unknown word.
        mass = np.ones(CLASSES)
        whole = counts.groupBy("kind").agg(F.sum(F.col("n") + 1).alias("n")).toPandas()
        mass[whole.kind.to_numpy(np.int64)] += whole.n.to_numpy(np.float64)
        np.subtract.at(mass, shared[own], n[own] + 1.0)
        mass[kind[own]] += n[own] + 1
        names = top.word.to_numpy(np.int64).view(np.uint64)
        order = np.argsort(names)
        self.words, self.n, self.kind = names[order], n[order], kind[order]
        self.mass, self.states = mass, HiddenMarkovModel(mass)

    def look_up(self, names: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of words and their counts, or -1 for the count of a word not carried."""
        if not len(self.words):
            return kinds, np.full(len(names), -1)
        at = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        known = self.words[at] == names
        return np.where(known, self.kind[at], kinds), np.where(known, self.n[at], -1)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with their longest texts first.

    A block takes as many steps as its longest text has words, so texts of like length belong together.
    """
    for batch in batches:
        yield batch.take(pc.array_sort_indices(pc.binary_length(batch.column("text")), order="descending"))


def _encode(model: LanguageModel):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches):
            for _, raw, offsets in blocks(batch.column("text"), TRAINING_BLOCK):
                names, kinds, by_row = _tokens(raw, offsets)
                codes, active, _ = by_step(model.look_up(names, kinds)[0].astype(np.uint16), by_row)
                yield pa.RecordBatch.from_pydict({
                    "codes": pa.array([codes.tobytes()], pa.binary()),
                    "active": pa.array([active.astype(np.int32).tobytes()], pa.binary())})
    return encode


def _expect(model: LanguageModel):
    states = model.states

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 + STATES + CLASSES, STATES))
        for batch in batches:
            for codes, active in zip(batch.column("codes"), batch.column("active")):
                table, gain = states.counts(np.frombuffer(codes.as_buffer(), np.uint16),
                                            np.frombuffer(active.as_buffer(), np.int32))
                total[:-1] += table
                total[-1, 0] += gain
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), *(pa.array(c) for c in total.T)],
            names=["row", *(f"s{i}" for i in range(STATES))])
    return expect


def _round(codes: DataFrame, model: LanguageModel) -> float:
    """Learn from all blocks of classes; returns their log likelihood before that."""
    columns = [f"s{i}" for i in range(STATES)]
    found = (codes.mapInArrow(_expect(model), "row long, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("row").toPandas())
    if not len(found):
        return 0.0
    table = found[columns].to_numpy(np.float64)
    model.states.learn(table[:-1])
    return float(table[-1, 0])


def fit_language_model(texts: DataFrame, counts: DataFrame) -> LanguageModel:
    """Train on column text of ``texts``, whose :func:`word_counts` are ``counts``.

    Texts are written once as classes of two bytes a word, and every round goes over all
    of them.  Training ends when a round finds the likelihood of a token raised by less
    than GAIN, or after ROUNDS.
    """
    model = LanguageModel(counts)
    codes = materialize(texts.select("text").mapInArrow(_encode(model), "codes binary, active binary"))
    before = -np.inf
    for _ in range(ROUNDS):
        now = _round(codes, model) / max(1, model.tokens)
        if now - before < GAIN:
            break
        before = now
    return model


def _score(model: LanguageModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _by_length(batches):
            for begin, raw, offsets in blocks(batch.column("text"), BLOCK):
                names, kinds, by_row = _tokens(raw, offsets)
                kinds, n = model.look_up(names, kinds)
                rows = np.repeat(np.arange(len(by_row) - 1), np.diff(by_row))
                add = lambda x: np.bincount(rows, x, len(by_row) - 1)
                states = model.states.forward(kinds, by_row) / np.log(10) - add(np.log10(model.mass[kinds]))
                part = batch.slice(begin, len(by_row) - 1)
                # Words that the model doesn't carry: each distinct one of a row with its number.
                far = np.flatnonzero(n < 0)
                far = far[np.lexsort((names[far], rows[far]))]
                lead = np.ones(len(far), bool)
                lead[1:] = (np.diff(rows[far]) != 0) | (names[far][1:] != names[far][:-1])
                first = np.flatnonzero(lead)
                ends = np.searchsorted(rows[far][first], np.arange(len(by_row)))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v)) for v in (
                    names[far][first].view(np.int64), np.diff(np.append(first, len(far))))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("id"), part.column("check"), pa.array(np.diff(by_row)),
                     pa.array(add(n > 0).astype(np.int64)), pa.array(add(np.log10(np.maximum(n, 0) + 1.0))),
                     pa.array(states), *lists],
                    names=["doc", "id", "check", "n_tokens", "near", "weight", "states", "words", "times"])
    return score


def text_likelihoods(docs: DataFrame, training: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Score every text with a model trained on the texts of ``training``.

    Returns (doc, n_tokens, n_known, train_tokens, base_score, score) per row: tokens are
    lower-cased words and one end, known ones occur in training, and scores are log10
    probabilities under add-one word frequencies (base) and under the hidden Markov
    model.  Null and empty texts consist of their end alone.
    """
    training = training.select(F.col(text_col).alias("text"))
    counts = materialize(word_counts(training))
    model = fit_language_model(training, counts)
    row_id, text = F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(row_id.alias("doc"), *row_key(row_id, text), text.alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    scored = materialize(rows.mapInArrow(
        _score(model), f"doc {kind}, id long, check long, n_tokens long, near long, weight double, states double, "
                       "words array<long>, times array<long>"))
    # Rows that share id and check are copies: one of them looks up its words for all.
    far = (scored.groupBy("id", "check").agg(F.first("words").alias("words"), F.first("times").alias("times"))
           .select("id", "check", F.explode(F.arrays_zip("words", "times")).alias("w"))
           .select("id", "check", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
           .join(counts.select("word", "n"), "word")
           .groupBy("id", "check").agg(
               F.sum("times").alias("far"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more")))
    weight = F.col("weight") + F.coalesce("more", F.lit(0.0))
    return scored.drop("words", "times").join(far, ["id", "check"], "left").select(
        "doc", "n_tokens", (F.col("near") + F.coalesce("far", F.lit(0))).alias("n_known"),
        F.lit(int(model.tokens)).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))).alias("base_score"),
        (weight + F.col("states")).alias("score"))


def likelihood_report(docs: DataFrame) -> DataFrame:
    """Likelihood per document; one document in seven is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7, F.lit(2)) == 2
    found = text_likelihoods(docs, docs.where(~held_out)).withColumnRenamed("doc", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")
