"""Find every window of N items that also starts anywhere else in a corpus.

Items are bytes or words.  Windows are named by a running polynomial
sum over their items, which costs the same for any length; equal names mean equal
windows.  Shuffling a row for every position of the corpus would cost many times
its size, so Spark only sees *anchors*:

1. In every window of ``length`` items, the ``seed``-item substring with the
   smallest name is its anchor.  Equal windows have equal anchors at equal
   offsets, and neighbouring windows mostly share one.  Spark counts anchor names
   and drops all whose name occurs once: none of their windows can repeat.
2. The surviving anchors are extended to their *context*, all windows that share
   the anchor, named by the pair of its first and last window.  A context that
   occurs twice repeats as a whole and needs no further look.
3. Only anchors seen in several different contexts are extended window by window,
   on one copy of each context.

Nothing is sampled or capped.  Counts are combined before each shuffle, so a
passage found in a third of all documents is one row per task.  Contexts of one
very common anchor are split into groups of about ``GROUP``; windows found once in
such a group meet those of the other groups in a further count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, functions as F, types as T

from rentlens.llm.arrays import (
    BYTE_NAMES, blocks, pair_names, running_names, sliding_min, words,
)
from rentlens.session import materialize

#: Items named at once, few enough for a processor's cache.
PIECE = 1 << 16
GROUP = 4096
_POSITION = np.uint64((1 << 20) - 1)
#: A span is one number: its start times WIDTH, plus its length.
WIDTH = 1 << 16

# Items of a block: their names (or bytes), first bytes, ends, offsets by row.
Items = Callable[[np.ndarray, np.ndarray], tuple]


def byte_items(raw: np.ndarray, offsets: np.ndarray) -> tuple:
    return raw, None, None, offsets


def word_items(raw: np.ndarray, offsets: np.ndarray) -> tuple:
    return words(raw, offsets)


def _names(items: np.ndarray) -> np.ndarray:
    return BYTE_NAMES[items] if items.dtype == np.uint8 else items


def _runs(items: np.ndarray, offsets: np.ndarray, length: int, seed: int,
          ) -> Iterator[tuple[np.ndarray, ...]]:
    """(row, first window, number of windows, anchor name, context name) by piece."""
    # Windows may not cross rows: the last length - 1 starts of each row are void.
    ends = offsets[1:]
    for base in range(0, len(items) - length + 1, PIECE):
        x = _names(items[base: base + PIECE + length - 1])
        seeds = running_names(x, seed)
        n = len(x) - length + 1
        order = (seeds & ~_POSITION) | np.arange(len(seeds), dtype=np.uint64)
        anchor = (sliding_min(order, length - seed + 1) & _POSITION).astype(np.int64)
        near = ends[np.searchsorted(ends, base): np.searchsorted(ends, base + len(x), "right") + 1]
        void = np.zeros(n + 1, np.int64)
        np.add.at(void, np.clip(near - length + 1 - base, 0, n), 1)
        np.add.at(void, np.clip(near - base, 0, n), -1)
        anchor[np.cumsum(void[:-1]) > 0] = -1
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.concatenate([first[1:], [n]]) - 1
        good = anchor[first] >= 0
        first, last = first[good], last[good]
        if not len(first):
            continue
        at = anchor[first]
        back = length - seed
        whole = lambda p: pair_names(seeds[p], seeds[p + back])
        context = pair_names(pair_names(whole(first), whole(last)), (last - first).astype(np.uint64))
        row = np.searchsorted(ends, first + base, "right")
        yield row, first + base - offsets[row], last - first + 1, seeds[at], context


def _emit_runs(items_of: Items, length: int, seed: int, only_names: bool):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, raw, offsets in blocks(batch.column("text")):
                items, _, _, by_row = items_of(raw, offsets)
                for row, first, count, anchor, context in _runs(items, by_row, length, seed):
                    columns = {"anchor": anchor.view(np.int64)}
                    if not only_names:
                        rows = pa.array(row + begin)
                        columns |= {
                            "context": context.view(np.int64), "id": batch.column("id").take(rows),
                            "check": batch.column("check").take(rows),
                            "place": first * 4096 + count,
                        }
                    yield pa.RecordBatch.from_pydict(columns)
    return emit


def row_key(row_id: Column, text: Column) -> list[Column]:
    """Columns id and check, 128 bits that rows share only if id and text are the same.

    Ids may be missing or of any type.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    return [F.xxhash64(row_id, text).alias("id"), F.xxhash64(F.lit(1), text, row_id).alias("check")]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows as (id, check, text), under the key of :func:`row_key`."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(*row_key(F.col(f"`{id_col}`"), text), text.alias("text"))


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Parts of few rows, so that a task holds few unpacked texts at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before they cross a shuffle."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in portions(batches):
        at = batch.schema.get_field_index("text")
        texts = batch.column(at).cast(pa.large_binary()).to_pylist()
        yield batch.set_column(at, "text", pa.array([pack(t or b"") for t in texts], pa.binary()))


def unpacked(column: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(t) for t in column.to_pylist()], pa.large_binary())


def _cut_contexts(items_of: Items, length: int):
    """The text of each context, cut from its document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts, wanted = unpacked(batch.column("text")), batch.column("wanted").to_pylist()
            for begin, raw, offsets in blocks(texts):
                _, first, end, by_row = items_of(raw, offsets)
                out = []
                for row in range(len(offsets) - 1):
                    for w in wanted[begin + row]:
                        i = by_row[row] + w["place"] // 4096
                        j = i + w["place"] % 4096 + length - 2
                        a, b = (i, j + 1) if first is None else (first[i], end[j])
                        out.append((w["anchor"], w["context"], w["groups"], raw[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else
                    [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())],
                    names=["anchor", "context", "groups", "text"])
    return cut


def _compare_windows(items_of: Items, length: int):
    """Windows that occur in two contexts of a group; groups arrive side by side."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def intervals(table, owner, a, b, window) -> pa.RecordBatch:
            rows = table.select(["anchor", "context"]).take(pa.array(owner)).combine_chunks()
            window = pa.nulls(len(owner), pa.int64()) if window is None else pa.array(window)
            columns = [c.combine_chunks() for c in rows.columns]
            return pa.RecordBatch.from_arrays(
                [*columns, pa.array(a), pa.array(b), window], names=["anchor", "context", "a", "b", "window"])

        def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
            names, owner, offset = [], [], []
            for begin, raw, offsets in blocks(table.column("text")):
                items, _, _, by_row = items_of(raw, offsets)
                windows = running_names(_names(items), length)
                counts = np.diff(by_row) - length + 1
                row = np.repeat(np.arange(len(counts)), counts)
                step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                names.append(windows[by_row[row] + step])
                owner.append(row + begin)
                offset.append(step)
            names, owner, offset = map(np.concatenate, (names, owner, offset))
            _, lead, at, seen = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
            again = seen[at] > 1
            edge = np.flatnonzero(np.diff(np.where(again, owner, -1 - owner))) + 1
            start = np.concatenate([[0], edge])
            end = np.concatenate([edge, [len(names)]]) - 1
            start, end = start[again[start]], end[again[start]]
            yield intervals(table, owner[start], offset[start], offset[end], None)
            # Of a group that was split off, each distinct window goes on once.
            lead = lead[table.column("groups").to_numpy()[owner[lead]] > 1]
            if len(lead):
                yield intervals(table, owner[lead], offset[lead], offset[lead], names[lead].view(np.int64))

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 2 * GROUP:
                continue
            table = pa.Table.from_batches(held)
            keys = table.column("anchor").to_numpy()
            cut = int(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))[-1])
            if cut:
                yield from settle(table.slice(0, cut))
                held = table.slice(cut).to_batches()
        if held and sum(b.num_rows for b in held):
            yield from settle(pa.Table.from_batches(held))
    return compare


def _repeated_windows(contexts: DataFrame, part: DataFrame) -> DataFrame:
    """First and last window, a and b, of each stretch of a context that repeats.

    A context found more than once repeats as a whole.  Its parts add nothing then, and would
    only multiply with the places where it is found.
    """
    last = F.when(F.col("n") > 1, F.col("place") % 4096 - 1)
    every = contexts.select("anchor", "context", last.alias("last")).where("last is not null").unionByName(
        part, allowMissingColumns=True)
    stretch = F.struct("a", "b")
    found = every.groupBy("anchor", "context").agg(
        F.max("last").alias("last"), F.collect_set(F.when(F.col("a").isNotNull(), stretch)).alias("parts"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("a"), F.col("last").alias("b")))
    return found.select("anchor", "context", F.inline(F.when(F.col("last").isNotNull(), whole).otherwise(F.col("parts"))))


def repeated_spans(texts: DataFrame, items_of: Items, length: int, seed: int) -> DataFrame:
    """Spans covered by repeated windows: (id, check, spans), spans in items.

    ``texts`` comes from :func:`keyed`.  Texts without a repeated window have no row.
    Two seeds must cover a window, so ``seed`` is at least half of ``length``.
    """
    if length - seed >= 4096 or length >= WIDTH // 2:
        raise ValueError(f"windows of {length} items are too long")
    if not length <= 2 * seed <= 2 * length:
        raise ValueError(f"seed must lie between {length / 2} and {length}, not {seed}")
    names = texts.mapInArrow(_emit_runs(items_of, length, seed, True), "anchor long")
    common = materialize(names.groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = texts.mapInArrow(
        _emit_runs(items_of, length, seed, False),
        "anchor long, context long, id long, check long, place long")
    runs = materialize(runs.join(common, "anchor"))

    contexts = runs.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "check", "place")).alias("at"))
    contexts = materialize(contexts.select("anchor", "context", "n", "at.*"))
    several = contexts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = (contexts.join(several, "anchor")
             .withColumn("groups", F.ceil(F.col("kinds") / GROUP))
             .groupBy("id", "check")
             .agg(F.collect_list(F.struct("anchor", "context", "groups", "place")).alias("wanted")))
    cut = (texts.mapInArrow(packed, "id long, check long, text binary")
           .join(mixed, ["id", "check"])
           .select("text", "wanted")
           .mapInArrow(_cut_contexts(items_of, length), "anchor long, context long, groups long, text binary"))
    group = F.expr("pmod(context, groups)")
    windows = materialize(
        cut.withColumn("part", group).repartition("anchor", "part").sortWithinPartitions("part", "anchor")
        .drop("part")
        .mapInArrow(_compare_windows(items_of, length),
                    "anchor long, context long, a long, b long, window long"))
    split = windows.where("window is not null")
    across = split.join(split.groupBy("window").count().where("count > 1"), "window")
    part = windows.where("window is null").drop("window").union(across.select("anchor", "context", "a", "b"))
    first = F.floor(F.col("place") / 4096)
    return (runs.join(_repeated_windows(contexts, part), ["anchor", "context"])
            .groupBy("id", "check")
            .agg(F.collect_set((first + F.col("a")) * WIDTH + F.col("b") - F.col("a") + length).alias("spans")))


def merged(column: pa.Array) -> list[list[tuple[int, int]]]:
    """For each row, its overlapping or touching spans joined into maximal ones, in order."""
    size = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    row, spans = np.repeat(np.arange(len(size)), size), column.flatten().to_numpy()
    order = np.lexsort((spans, row))
    row, start, end = row[order], spans[order] // WIDTH, spans[order] // WIDTH + spans[order] % WIDTH
    # Rows follow one another on one line, with a gap, so the furthest end so far stays within its row.
    shift = row * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + shift)
    apart = (start + shift)[1:] > reach[:-1]
    first = np.flatnonzero(np.concatenate([[True], apart])[: len(row)])
    last = np.concatenate([first[1:], [len(row)]]) - 1
    out: list[list[tuple[int, int]]] = [[] for _ in size]
    if len(row):
        for r, a, b in zip(row[first].tolist(), start[first].tolist(), (reach - shift)[last].tolist()):
            out[r].append((a, b))
    return out


def with_spans(docs: DataFrame, items_of: Items, length: int, seed: int,
               id_col: str, text_col: str) -> DataFrame:
    """Every row of ``docs`` as (row, text, spans): its other columns, packed text, repeats."""
    key = keyed(docs, id_col, text_col)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(others.alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    rows = rows.select(*row_key(F.col("row").getField(id_col), F.col("text")), "row", "text")
    schema = T.StructType([*rows.schema.fields[:3], T.StructField("text", T.BinaryType())])
    spans = repeated_spans(key, items_of, length, seed)
    return rows.mapInArrow(packed, schema).join(spans, ["id", "check"], "left").select("row", "text", "spans")
