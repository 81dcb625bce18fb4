"""Text quality from random-indexing word vectors and a small neural network.

Every word gives two tokens: itself, in lower case, and its shape (``Aa,``, ``A!!``,
``|``); a word that repeats the one before it counts as an echo.  Tokens share a
fixed number of buckets.  A bucket has a sparse random index vector, and its word
vector is the sum of the index vectors of all its neighbours in the whole corpus.
Vectors are pooled per document and scored by a two-layer network, whose
probabilities are calibrated with a temperature on labelled texts it did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from rentlens.llm.arrays import LOWER, blocks, span_names, words
from rentlens.llm.samples import hash_share

BUCKETS, WIDTH, ECHO = 8192, 64, 0
#: Labelled texts, chosen by a hash, that the network learns from at most, or a few more.
LEARNED = 20_000
BLOCK = 1 << 18

_rng = np.random.default_rng(7)
_AT = _rng.integers(0, WIDTH, (2, BUCKETS))
_SIGN = _rng.choice([-1.0, 1.0], (2, BUCKETS))
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[128:] = 97, 65, 48, 97


def tokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the tokens of a block, and their offsets by row."""
    _, first, end, by_row = words(raw, offsets)
    if not len(first):
        return np.zeros(0, np.int64), by_row
    name = span_names(LOWER[raw], first, end)
    bucket = 1 + (name % np.uint64(BUCKETS - 1)).astype(np.int64)
    again = np.flatnonzero(name[1:] == name[:-1]) + 1
    starts = np.zeros(len(name) + 1, bool)
    starts[by_row] = True
    bucket[again[~starts[again]]] = ECHO
    # The shape keeps one byte of each run of letters or digits within a word.
    kind = _SHAPE[raw]
    keep = np.ones(len(raw), bool)
    keep[1:] = kind[1:] != kind[:-1]
    keep[first] = True
    at = np.concatenate([[0], np.cumsum(keep)])
    shape = 1 + (span_names(kind[keep], at[first], at[end]) % np.uint64(BUCKETS - 1)).astype(np.int64)
    return np.stack([bucket, shape], axis=1).ravel(), by_row * 2


def _neighbours(text_col: str):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * WIDTH)
        for batch in batches:
            for _, raw, offsets in blocks(batch.column(text_col), BLOCK):
                token, by_row = tokens(raw, offsets)
                row = np.repeat(np.arange(len(by_row) - 1), np.diff(by_row))
                for step in (1, 2, 3, 4):
                    same = np.flatnonzero(row[step:] == row[:-step])
                    a, b = token.take(same), token.take(same + step)
                    for at, sign in zip(_AT, _SIGN):
                        place = np.concatenate([a * WIDTH + at[b], b * WIDTH + at[a]])
                        total += np.bincount(place, np.concatenate([sign[b], sign[a]]), len(total))
        vectors = total.reshape(BUCKETS, WIDTH)
        used = np.flatnonzero(np.abs(vectors).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(v) for v in vectors[used].T)], names=["bucket", *_COLUMNS])
    return add_up


_COLUMNS = [f"v{i}" for i in range(WIDTH)]


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit vectors of all buckets, from every text."""
    sums = (docs.select(text_col)
            .mapInArrow(_neighbours(text_col), "bucket long, " + ", ".join(f"{c} double" for c in _COLUMNS))
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in _COLUMNS]).toPandas())
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    found = sums[_COLUMNS].to_numpy(np.float64)
    vectors[sums.bucket.to_numpy(np.int64)] = found / np.maximum(np.linalg.norm(found, axis=1), 1e-9)[:, None]
    return vectors


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean token vector of each text; zeros for texts without words."""
    out = [np.zeros((0, WIDTH), np.float32)]
    across = np.ascontiguousarray(vectors.T)  # sums along a row are much faster than down a column
    for _, raw, offsets in blocks(texts, BLOCK):
        token, by_row = tokens(raw, offsets)
        counts = np.diff(by_row)
        means = np.zeros((len(counts), WIDTH), np.float32)
        if len(token):
            full = counts > 0
            sums = np.add.reduceat(across.take(token, axis=1), by_row[:-1][full], axis=1)
            means[full] = sums.T / counts[full, None]
        out.append(means)
    return np.concatenate(out)


class QualityModel:
    """Word vectors, a two-layer network over pooled vectors, and its temperature."""

    def __init__(self, vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32) -> None:
        self.vectors, self.temperature = vectors, 1.0
        held = np.arange(len(y)) % 5 == 0
        x_fit, y_fit = x[~held], y[~held]
        self.mean = x_fit.mean(axis=0) if len(x_fit) else np.zeros(WIDTH)
        self.scale = x_fit.std(axis=0) + 1e-3 if len(x_fit) else np.ones(WIDTH)
        r = np.random.default_rng(1)
        self.w = [r.normal(0, WIDTH**-0.5, (WIDTH, hidden)), np.zeros(hidden), r.normal(0, hidden**-0.5, hidden),
                  np.zeros(1)]
        if len(y_fit):
            self._learn((x_fit - self.mean) / self.scale, y_fit, r)
        if held.any() and len(set(y[held])) == 2:
            z = self._logit(x[held])
            losses = [(np.logaddexp(0, np.where(y[held] == 1, -z, z) / t).mean(), t)
                      for t in np.geomspace(0.25, 8, 41)]
            self.temperature = min(losses)[1]

    def _learn(self, x: np.ndarray, y: np.ndarray, r: np.random.Generator) -> None:
        """Minibatch Adam on the log loss with a little weight decay."""
        m, v, step = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w], 0
        for _ in range(max(30, 200_000 // len(y))):
            for rows in np.array_split(r.permutation(len(y)), max(1, len(y) // 256)):
                step += 1
                h = np.tanh(x[rows] @ self.w[0] + self.w[1])
                e = (1 / (1 + np.exp(-(h @ self.w[2] + self.w[3]))) - y[rows]) / len(rows)
                back = np.outer(e, self.w[2]) * (1 - h * h)
                grads = [x[rows].T @ back, back.sum(axis=0), h.T @ e, e.sum(keepdims=True)]
                for k, g in enumerate(grads):
                    g = g + 1e-4 * self.w[k]
                    m[k] = 0.9 * m[k] + 0.1 * g
                    v[k] = 0.99 * v[k] + 0.01 * g * g
                    self.w[k] -= 0.005 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)

    def _logit(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh((x - self.mean) / self.scale @ self.w[0] + self.w[1])
        return h @ self.w[2] + self.w[3]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability that each text is good."""
        z = self._logit(pooled(texts, self.vectors)) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", learned: int = LEARNED) -> QualityModel:
    """Learn from ``labels`` (id, 0 or 1); word vectors come from all of ``docs``.

    Labels that are null or whose document is missing are left out.  Without any
    labelled text every score is one half.
    """
    vectors = word_vectors(docs, text_col)
    usable = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")))
    chosen = usable.where(hash_share("id", learned, usable.count()))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"),
                 pa.array(list(pooled(batch.column("text"), vectors)), pa.list_(pa.float32()))],
                names=["id", "label", "x"])

    found = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(chosen), "id")  # about ``learned`` rows at most
             .mapInArrow(pool, "id long, label int, x array<float>").toPandas())
    found = found.sort_values("id", kind="stable")
    x = np.stack(found.x.to_numpy()).astype(np.float64) if len(found) else np.zeros((0, WIDTH))
    if not len(found):
        model = QualityModel(vectors, x, np.zeros(0))
        model.w[2][:] = 0
        return model
    order = np.random.default_rng(2).permutation(len(found))
    return QualityModel(vectors, x[order], found.label.to_numpy(np.float64)[order])


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """(row, score) for each row of ``docs``, ``row`` holding all its columns.

    Null and empty texts are scored like any text, from a vector of zeros.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(model.scores(row.field(text_col)))], names=["row", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(score, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score per document; the labels of one document in three are never used."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3, F.lit(1)) == 1
    model = fit_quality(docs, labels.where(~held_out))
    found = score_quality(docs.select("doc_id", "text"), model).select("row.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
