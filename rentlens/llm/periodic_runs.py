"""Find stretches of words that repeat with a period, and cut them down to one period.

A run is a stretch in which words ``period`` apart are identical, at least two periods
long and impossible to extend.  Such loops come from broken generators and templates.

Suffixes of a text fall into classes by their longest common prefix.  Starting with one
class per suffix, classes are united in descending order of that prefix, as Kruskal's
algorithm unites trees, and each keeps its start positions in order.  When two positions
become neighbours in a class at a distance no longer than the common prefix, the text
between them repeats at once: they seed a run.  A run's first position always does so.

Texts are independent, so Spark only deals out rows.  Sorting covers a block of texts at
once, and texts in which no short window occurs twice take no part in it.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from rentlens.llm.arrays import blocks, pair_names, window_names, words

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _looping_rows(names: np.ndarray, by_row: np.ndarray, window: int) -> np.ndarray:
    """Rows in which some window of words occurs twice; all others have no run."""
    row = np.repeat(np.arange(len(by_row) - 1), np.diff(by_row))
    if len(names) <= window:
        return np.zeros(0, np.int64)
    here = window_names(names, window)
    inside = row[: len(here)] == row[window - 1:]
    row = row[: len(here)][inside]
    keys = pair_names(here[inside], row.astype(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    return np.unique(row[order[1:][keys[1:] == keys[:-1]]])


def _suffix_order(names: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all rows in order, and the prefix each shares with the one before.

    ``ends`` holds the end of the row of each position.  Ranks double their length per
    round; the kept ranks of all rounds then give the common prefixes.
    """
    n = len(names)
    rank = np.unique(pair_names(names, ends.astype(np.uint64)), return_inverse=True)[1] + 1
    place, levels, span = np.arange(n), [rank], 1
    while True:
        after = np.zeros(n, np.int64)
        inside = place + span < ends
        after[inside] = rank[place[inside] + span]
        key = rank * np.int64(n + 1) + after
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == n:
            break
        levels.append(rank)
        span *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        # No two windows that a row's end cuts short are equal, so equal ranks mean equal words.
        same = (a < n) & (b < n)
        same[same] = levels[level][a[same]] == levels[level][b[same]]
        for x in (shared, a, b):
            x[same] += 1 << level
    return order, shared


def _seeds(order: np.ndarray, shared: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(first position, period, end) wherever neighbours in a class repeat at once."""
    links = np.flatnonzero(shared >= least)
    links = links[np.argsort(-shared[links], kind="stable")]
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    found = []

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for a, b, common in zip(order[links].tolist(), order[links + 1].tolist(), shared[links].tolist()):
        a, b = root(a), root(b)
        large, small = members.pop(a, None) or [a], members.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        last, final = -1, len(small) - 1
        for i, x in enumerate(small):
            at = bisect(large, x)
            if at and large[at - 1] > last and x - large[at - 1] <= common:
                found.append((large[at - 1], x - large[at - 1], x + common))
            if at < len(large) and (i == final or small[i + 1] > large[at]) and large[at] - x <= common:
                found.append((x, large[at] - x, large[at] + common))
            last = x
        if len(small) == 1:
            insort(large, small[0])
        else:
            large += small
            large.sort()
        members[a] = large
    return found


def runs_of_rows(names: np.ndarray, by_row: np.ndarray, least: int) -> dict[int, np.ndarray]:
    """Runs of each row that has any: an array of (start, length, period), in order."""
    rows = _looping_rows(names, by_row, (least + 1) // 2)
    if not len(rows):
        return {}
    counts = by_row[rows + 1] - by_row[rows]
    ends = np.cumsum(counts)
    picked = np.concatenate([names[by_row[r]: by_row[r + 1]] for r in rows])
    seeds = _seeds(*_suffix_order(picked, np.repeat(ends, counts)), (least + 1) // 2)
    if not seeds:
        return {}
    start, period, end = np.array(seeds, np.int64).T
    order = np.lexsort((start, period, end))
    start, period, end = start[order], period[order], end[order]
    first = np.concatenate([[True], (end[1:] != end[:-1]) | (period[1:] != period[:-1])])
    first &= end - start >= np.maximum(least, 2 * period)
    start, period, end = start[first], period[first], end[first]
    order = np.lexsort((period, start))
    start, period, end = start[order], period[order], end[order]
    owner = np.searchsorted(ends, start, "right")
    cuts = np.flatnonzero(np.diff(owner)) + 1
    runs = np.stack([start - (ends - counts)[owner], end - start, period], axis=1)
    return {int(rows[o[0]]): r for o, r in zip(np.split(owner, cuts), np.split(runs, cuts)) if len(o)}


def _kept(text: bytes, runs: np.ndarray | None) -> bytes:
    """Words joined by single spaces, without those that follow a run's first period."""
    found = text.split()
    if runs is not None:
        edge = np.zeros(len(found) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        found = [found[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
    return b" ".join(found)


def _search(least: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            counts, runs, kept = [], [], []
            for begin, raw, offsets in blocks(texts):
                names, _, _, by_row = words(raw, offsets)
                found = runs_of_rows(names, by_row, least)
                counts += np.diff(by_row).tolist()
                data = raw.tobytes()
                for row, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                    here = found.get(row)
                    kept.append(_kept(data[a:b], here))
                    runs.append([] if here is None else [
                        {"start": s, "length": n, "period": p} for s, n, p in here.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(_RUN)),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["row", "n_words", "runs", "collapsed"])
    return search


def collapse_runs(docs: DataFrame, least: int = 12, text_col: str = "text") -> DataFrame:
    """Find all runs of at least ``least`` words and keep one period of each.

    Words are separated by ASCII white space and compared unchanged.  Returns (row,
    n_words, runs, collapsed) for each row of ``docs``: ``row`` is a struct of its other
    columns, ``runs`` lists start, length and smallest period in words, ordered by start
    and period, and ``collapsed`` holds the words left, joined by single spaces.  A word
    goes if any run contains it after that run's first period.  Null, empty and blank
    texts have no words and no runs; repeated rows are treated alike; an empty table
    gives no rows.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(others.alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = T.StructType([
        rows.schema["row"], T.StructField("n_words", T.LongType()),
        T.StructField("runs", T._parse_datatype_string(RUNS)), T.StructField("collapsed", T.StringType())])
    return rows.mapInArrow(_search(least), schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the longest of them, and digests of runs and words left."""
    longest = F.array_max(F.transform(
        "runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256)
        .alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
