"""Language of a text by character language models.

One interpolated Kneser-Ney model of four characters is trained per language.  Its
four-, three-, two- and one-character strings are 64-bit codes in sorted arrays with
their log probabilities and back-off weights beside them.  A text goes to the language
with the lowest cross-entropy per character.  Held-back training texts calibrate how
far probabilities follow the gap between languages, and above which cross-entropy a
text is marked as rejected: written in none of the learned languages.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rentlens.llm.arrays import blocks
from rentlens.llm.samples import hash_share
from rentlens.session import materialize

ORDER, DISCOUNT = 4, 0.75
BLANK = 32
#: Training texts per language, at most or a few more, chosen by a hash of the text.
TEXTS_PER_LANGUAGE = 2000


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """16-bit code of each code point, and whether it is a letter.

    Letters and marks have the code of their lower case, all others that of a blank.
    """
    table, letter = np.full(0x110000, BLANK, np.uint64), np.zeros(0x110000, bool)
    for c in [*range(0xD800), *range(0xE000, 0x40000)]:  # no letters are assigned above
        letter[c] = (s := chr(c)).isalpha()
        if letter[c] or unicodedata.category(s)[0] == "M":
            low = s.lower()
            code = (ord(low) if len(low) == 1 else c) % 0xFFFF
            table[c] = 1 if code in (0, BLANK) else code
    return table, letter


def grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all four-character strings of a block, their offsets by row, letters by row.

    Everything but letters counts as a blank, runs of blanks as one, and each text
    begins and ends with blanks.
    """
    lead = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    table, letter = _letters()
    codes = table[points]
    letters = np.concatenate([[0], np.cumsum(letter[points])])[lead]
    first = np.zeros(len(codes), bool)
    first[lead[:-1][lead[:-1] < len(codes)]] = True
    keep = codes != BLANK
    keep[1:] |= (codes[:-1] != BLANK) & ~first[1:]
    at = np.concatenate([[0], np.cumsum(keep)])[lead]
    codes = np.insert(codes[keep], np.repeat(at[:-1], ORDER - 1), np.uint64(BLANK))
    at = at + np.arange(len(at)) * (ORDER - 1)
    code = codes[: len(codes) - ORDER + 1].copy()
    for k in range(1, ORDER):
        code = (code << np.uint64(16)) | codes[k: len(codes) - ORDER + 1 + k]
    # Strings are named by their last character, and rows begin after their blanks.
    valid = np.ones(len(code), bool)
    for k in range(1, ORDER):
        gone = at[1:-1] - k
        valid[gone[(gone >= 0) & (gone < len(code))]] = False
    # The void strings before a row are the same number for each row but the first.
    counts = np.diff(at) - (ORDER - 1)
    return code[valid], np.concatenate([[0], np.cumsum(counts)]), np.diff(letters)


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language, from counts of strings."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order].astype(np.float64)
        self.levels = []  # from the longest strings: codes, log p, contexts, log back-off
        levels = []
        for n in range(ORDER, 0, -1):
            context, at, kinds = np.unique(codes >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(at, counts)
            levels.append((codes, (counts - DISCOUNT) / total[at], context, DISCOUNT * kinds / total))
            # Below the longest, a string counts once for each character seen before it.
            codes, counts = np.unique(codes & np.uint64((1 << 16 * (n - 1)) - 1), return_counts=True)
            counts = counts.astype(np.float64)
        self.floor = float(np.log(levels[-1][3][0] / (len(levels[-1][0]) + 1)))
        lower = None
        for n, (codes, p, context, back) in zip(range(1, ORDER + 1), reversed(levels)):
            shorter = codes & np.uint64((1 << 16 * (n - 1)) - 1)
            below = 1 / (len(codes) + 1) if lower is None else np.exp(self._log(shorter, n - 1))
            at = np.searchsorted(context, codes >> np.uint64(16))
            lower = (codes, np.log(p + back[at] * below), context, np.log(back))
            self.levels.insert(0, lower)

    def _log(self, codes: np.ndarray, n: int) -> np.ndarray:
        """Log probability of the last of n characters after those before it."""
        out, left = np.zeros(len(codes)), np.arange(len(codes))
        for known, log_p, context, back in self.levels[len(self.levels) - n:]:
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            hit = known[at] == codes
            out[left[hit]] += log_p[at[hit]]
            codes, left = codes[~hit], left[~hit]
            before = codes >> np.uint64(16)
            at = np.minimum(np.searchsorted(context, before), len(context) - 1)
            out[left] += np.where(context[at] == before, back[at], 0)
            n -= 1
            codes = codes & np.uint64((1 << 16 * n) - 1)
        out[left] += self.floor - self.levels[-1][3][0]
        return out

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        return self._log(codes, ORDER)


class LanguageModel:
    """The models of all languages with their calibration."""

    def __init__(self, models: dict[str, CharacterModel]) -> None:
        self.names, self.models = list(models), list(models.values())
        self.sharpness, self.limits = 20.0, np.full(len(models), np.inf)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each language; letters per text."""
        out, letters = [np.zeros((0, len(self.names)))], [np.zeros(0, np.int64)]
        for _, raw, offsets in blocks(texts):
            codes, at, n = grams(raw, offsets)
            kinds, back = np.unique(codes, return_inverse=True)
            rows = np.repeat(np.arange(len(n)), np.diff(at))
            sums = [np.bincount(rows, m.log_probability(kinds)[back], len(n)) for m in self.models]
            out.append(-np.stack(sums, axis=1) / np.maximum(np.diff(at), 1)[:, None])
            letters.append(n)
        return np.concatenate(out), np.concatenate(letters)

    def shares(self, entropies: np.ndarray) -> np.ndarray:
        x = np.exp(-self.sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
        return x / x.sum(axis=1, keepdims=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for begin, raw, offsets in blocks(batch.column("text")):
            codes, at, _ = grams(raw, offsets)
            row = np.repeat(langs[begin: begin + len(offsets) - 1], np.diff(at))
            for lang in set(row):
                kinds, counts = np.unique(codes[row == lang], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(kinds), pa.string()),
                    "code": kinds.view(np.int64), "n": counts})


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from rows (text, lang); None if no row has both a letter and a language.

    About ``texts_per_language`` whole texts of each language are used at most; a fifth
    of them only calibrates, unless a language has fewer than fifty.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    chosen, large = F.lit(False), []
    for lang, rows in labelled.groupBy("lang").count().collect():
        chosen |= (F.col("lang") == lang) & hash_share("text", texts_per_language, rows)
        large += [lang] if rows >= 50 else []
    held = F.col("lang").isin(large) & (F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    taken = materialize(labelled.where(chosen).withColumn("held", held))
    counts = (taken.where("not held").select("lang", "text")
              .mapInArrow(_count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    models = {lang: CharacterModel(g.code.to_numpy(np.int64).view(np.uint64), g.n.to_numpy())
              for lang, g in counts.groupby("lang")}
    if not models:
        return None
    model = LanguageModel(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies, letters = model.entropies(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array(list(entropies), pa.list_(pa.float64())), pa.array(letters)],
                names=["lang", "e", "letters"])

    held = (taken.where("held").select("lang", "text")
            .mapInArrow(measure, "lang string, e array<double>, letters long").where("letters > 0").toPandas())
    held = held[held.lang.isin(model.names)]
    if len(held):
        _calibrate(model, held)
    return model


def _calibrate(model: LanguageModel, held: pd.DataFrame) -> None:
    entropies = np.stack(held.e.to_numpy())
    right = np.array([model.names.index(x) for x in held.lang])
    own = entropies[np.arange(len(right)), right]
    fits = []
    for model.sharpness in (1.0, 2.0, 5.0, 10.0, 20.0, 50.0):
        share = model.shares(entropies)[np.arange(len(right)), right]
        fits.append((-np.log(np.maximum(share, 1e-9)).mean(), model.sharpness))
    model.sharpness = min(fits)[1]
    for k in range(len(model.names)):
        if (right == k).any():
            model.limits[k] = own[right == k].mean() + 6 * own[right == k].std() + 0.5


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, rejected) for each row of ``docs``.

    lang_pred is ``und`` with score 0 where a text is null or has no letter, or where
    nothing was learned.  rejected marks texts that fit even their best language badly.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            names, score, rejected = ["und"] * n, np.zeros(n), np.ones(n, bool)
            if model is not None and n:
                entropies, letters = model.entropies(batch.column("text"))
                best = entropies.argmin(axis=1)
                names = [model.names[b] if k else "und" for b, k in zip(best, letters)]
                score = np.where(letters > 0, model.shares(entropies).max(axis=1), 0)
                rejected = (letters == 0) | (entropies.min(axis=1) > model.limits[best])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)],
                names=["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, rejected boolean")


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted language per document; one document in five is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(0)) == 0
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    found = predict_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
