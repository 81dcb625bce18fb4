"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word shingles is hashed once and split into bins by the
leading bits; the smallest hash of each bin is the signature.  An empty bin copies
a non-empty one that it picks in a random order of its own (optimal densification),
so short texts keep unbiased signatures.  Bands of the signature are buckets.

Pairs are bounded by stars: a bucket compares its members with one centre only, and
as centre it takes its most typical member, the one whose other buckets are
largest.  Edited copies resemble their original more than each other, so the centre
usually is the original and joins the whole bucket.  Where a bucket still holds more
than one component, its members are compared across components, many at a time
within a task, so no link is lost and no row is made for a pair that is none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rentlens.llm.arrays import blocks, pair_names, words
from rentlens.llm.components import components
from rentlens.llm.repeats import keyed, packed, row_key, unpacked
from rentlens.session import materialize

BINS, ROWS = 128, 4  # 32 bands; a pair at 0.8 shares none with probability 5e-8
#: Signature bins that must agree before texts are compared: six deviations below 0.8.
LEAST_EQUAL = 72
#: Members of a bucket that meet in one task.
PART = 2000

_rng = np.random.default_rng(11)
_ORDERS = np.array([_rng.permutation(BINS) for _ in range(BINS)])
_SHIFT = np.uint64(64 - BINS.bit_length() + 1)


def _distinct(names: np.ndarray) -> np.ndarray:
    """Sorted distinct names; for short arrays much faster than numpy's own function."""
    names = np.sort(names)
    lead = np.ones(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=lead[1:])
    return names[lead]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle names of each text; a shorter text is one shingle."""
    for _, raw, offsets in blocks(texts):
        names, _, _, by_row = words(raw, offsets, lower=True)
        shingles = names
        for k in range(1, size):
            shingles = pair_names(shingles[:-1], names[k:])
        for a, b in zip(by_row[:-1].tolist(), by_row[1:].tolist()):
            if b - a >= size:
                yield _distinct(shingles[a: b - size + 1])
            else:
                whole = names[a:b]
                for _ in range(len(whole) - 1):
                    whole = pair_names(whole[:-1], whole[1:])
                yield whole


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest shingle name by bin, with empty bins densified."""
    bins = (shingles >> _SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    out[bins[first]] = shingles[first]
    full[bins[first]] = True
    empty = np.flatnonzero(~full)
    if len(empty):
        orders = _ORDERS[empty]
        out[empty] = out[orders[np.arange(len(empty)), full[orders].argmax(axis=1)]]
    return out


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sets, values = [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                n.append(len(shingles))
                if not len(shingles):
                    sets.append(None)
                    continue
                sums = np.array([shingles.sum(), pair_names(shingles, shingles).sum()])
                sets.append(sums.tobytes())
                values.append(signature(shingles))
            signed = np.array(values, np.uint64).reshape(-1, BINS)
            band = np.tile(np.arange(BINS // ROWS, dtype=np.uint64), (len(signed), 1))
            for k in range(ROWS):
                band = pair_names(band, signed[:, k::ROWS])
            # Rows without shingles have neither marks nor bands.
            none = np.array([s is None for s in sets], bool)
            place = pa.array(np.cumsum(~none) - 1, mask=none)
            marks = pa.array([m.tobytes() for m in (signed & np.uint64(255)).astype(np.uint8)], pa.binary()).take(place)
            bands = pa.array(list(band.view(np.int64)), pa.list_(pa.int64())).take(place)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc", "id", "check")), pa.array(n, pa.int64()),
                 pa.array(sets, pa.binary()), marks, bands],
                names=["doc", "id", "check", "n", "set", "mark", "bands"])
    return sign


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in enough bins."""
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS)
                for c in ("mark_a", "mark_b"))
        yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= LEAST_EQUAL))


def _confirm(size: int, percent: int):
    """Pairs whose full shingle sets reach the wanted similarity."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, first = [], None, None
            for a, x, y in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if a != last:
                    last, first = a, next(shingle_sets(unpacked(pa.array([x.as_py()])), size))
                other = next(shingle_sets(unpacked(pa.array([y.as_py()])), size))
                common = len(np.intersect1d(first, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(first) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _links(pairs: DataFrame, marks: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough."""
    of = lambda table, column, end: table.select(
        F.col("set").alias(end), F.col(column).alias(f"{column}_{end}"))
    likely = materialize(
        pairs.distinct().join(of(marks, "mark", "a"), "a").join(of(marks, "mark", "b"), "b")
        .mapInArrow(_alike, "a binary, b binary"))
    return materialize(
        likely.join(of(texts, "text", "b"), "b").join(of(texts, "text", "a"), "a")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_confirm(size, percent), "a binary, b binary"))


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole blocks from rows sorted by block, with the offsets of the blocks."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(batch)
        if not held or batch is not None and sum(b.num_rows for b in held) < 2 * PART:
            continue
        table = pa.Table.from_batches(held)
        names = table.column("block").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(names)) + 1, [len(names)]])
        if batch is not None:
            cuts = cuts[:-1]
        yield table.slice(0, cuts[-1]), cuts
        held = table.slice(cuts[-1]).to_batches()


def _others(roots: np.ndarray) -> np.ndarray:
    """Rows outside the most common component: every pair to compare has one of them."""
    kinds, at, n = np.unique(roots, return_inverse=True, return_counts=True)
    return np.flatnonzero(at != n.argmax()) if len(kinds) > 1 else np.zeros(0, np.int64)


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose signature is close to one of another component in their block."""
    for table, cuts in _by_block(batches):
        marks = np.frombuffer(b"".join(table.column("mark").to_pylist()), np.uint8).reshape(-1, BINS)
        roots, keep = table.column("root").to_numpy(), np.zeros(table.num_rows, bool)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            for i in _others(roots[a:b]):
                close = (marks[a:b] == marks[a + i]).sum(axis=1) >= LEAST_EQUAL
                close &= roots[a:b] != roots[a + i]
                keep[a:b] |= close
                keep[a + i] |= close.any()
        yield from table.select(["block", "set", "root"]).filter(pa.array(keep)).to_batches()


def _compared(size: int, percent: int):
    """One link for each row and component of its block that are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _by_block(batches):
            roots, names, out = table.column("root").to_numpy(), table.column("set").to_pylist(), []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                others = _others(roots[a:b])
                if not len(others):
                    continue
                texts = unpacked(table.column("text").slice(a, b - a).combine_chunks())
                sets = list(shingle_sets(texts, size))
                counts = np.array([len(s) for s in sets])
                first = np.cumsum(counts) - counts
                kinds, flat = np.unique(np.concatenate(sets), return_inverse=True)
                for i in others:
                    own = np.zeros(len(kinds), np.int64)
                    own[flat[first[i]: first[i] + counts[i]]] = 1
                    common = np.add.reduceat(own[flat], first)
                    alike = (100 * common >= percent * (counts + counts[i] - common)) & (roots[a:b] != roots[a + i])
                    j = np.flatnonzero(alike)
                    j = j[np.unique(roots[a:b][j], return_index=True)[1]]
                    out += [(names[a + i], names[a + k]) for k in j.tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], pa.binary()) for k in (0, 1)], names=["a", "b"])
    return compare


def _links_between(members: DataFrame, sizes: DataFrame, roots: DataFrame, sets: DataFrame,
                   texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between components that still share a bucket, every pair compared.

    A large bucket is dealt out to blocks, one for each pair of its parts of about PART
    members, so that no task holds a whole bucket.
    """
    now = members.join(roots.withColumnRenamed("node", "set"), "set", "left").select(
        "band", "set", F.xxhash64(F.coalesce("root", "set")).alias("root"))
    mixed = now.groupBy("band").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r != s")
    parts = F.ceil(F.col("count") / PART)
    part = F.pmod(F.xxhash64("set"), parts)
    rows = (now.join(mixed.join(sizes, "band").select("band", parts.alias("parts"), "count"), "band")
            .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select(F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                    "set", "root"))
    likely = materialize(
        rows.join(sets.select("set", "mark"), "set").repartition("block").sortWithinPartitions("block")
        .select("block", "set", "root", "mark").mapInArrow(_likely, "block long, set binary, root long"))
    return materialize(
        likely.join(texts, "set").repartition("block").sortWithinPartitions("block")
        .select("block", "set", "root", "text").mapInArrow(_compared(size, percent), "a binary, b binary"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Words are split at ASCII white space, with A-Z in lower case.  Returns (doc, id,
    check, n_shingles, component_id, kept, group) per row: doc is its id, of any type
    that has an order; id and check are its :func:`row_key`; component_id is the smallest
    doc reachable over links, kept whether that is its own, and group a name of the
    component.  Texts of fewer than
    ``size`` words are one shingle; null, empty and blank texts have none and link with
    nothing.  Repeated rows link with each other; rows without an id never name a
    component that has another id, and are kept where none has.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    signed = materialize(texts.select("doc", *row_key(F.col("doc"), F.col("text")), "text").mapInArrow(
        _sign(size), f"doc {kind}, id long, check long, n long, set binary, mark binary, bands array<long>"))
    sets = signed.where("set is not null").groupBy("set").agg(
        F.min("doc").alias("least"), F.first("mark").alias("mark"), F.first("bands").alias("bands"),
        F.min(F.struct("id", "check")).alias("at"))
    sets = materialize(sets)

    members = sets.select("set", F.explode("bands").alias("band"))
    sizes = materialize(members.groupBy("band").count().where("count > 1"))
    members = members.join(sizes, "band")
    typical = members.groupBy("set").agg(F.sum("count").alias("weight"))
    members = materialize(members.drop("count").join(typical, "set"))

    # Only texts that share a bucket are ever compared.
    wanted = members.select("set").distinct().join(sets.select("set", "at.*"), "set")
    texts = materialize(
        keyed(docs, id_col, text_col).mapInArrow(packed, "id long, check long, text binary")
        .join(wanted, ["id", "check"]).select("set", "text").dropDuplicates(["set"]))

    centre = members.groupBy("band").agg(F.max(F.struct("weight", "set")).alias("top"))
    pairs = members.join(centre, "band").where("set != top.set").select(
        F.col("top.set").alias("a"), F.col("set").alias("b"))
    links = _links(pairs, sets, texts, size, percent)
    roots = components(links)
    links = links.union(_links_between(members, sizes, roots, sets, texts, size, percent))
    roots = components(links)

    grouped = sets.select("set", "least").join(roots.withColumnRenamed("node", "set"), "set", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set"))
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    found = signed.select("doc", "id", "check", "n", "set").join(
        grouped.join(ids, "root").select("set", "root", "component_id"), "set", "left")
    component = F.when(F.col("set").isNull(), F.col("doc")).otherwise(F.col("component_id"))
    return found.select("doc", "id", "check", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("doc").eqNullSafe(component).alias("kept"), F.col("root").alias("group"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one document of each group.

    The smallest id stays; of rows that share it and their text, any one does.  Texts
    without words belong to no group and all stay.
    """
    first = near_duplicates(docs, size, percent, id_col, text_col).where("group is not null").groupBy("group").agg(
        F.min(F.struct(F.col("doc").isNull(), "doc", "id", "check")).alias("at")).select("at.id", "at.check")
    text = F.col(f"`{text_col}`")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    has_words = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    chosen = (docs.where(has_words).select(*row_key(F.col(f"`{id_col}`"), text), row)
              .join(first, ["id", "check"]).groupBy("id", "check").agg(F.first("row").alias("row")))
    return chosen.select("row.*").union(docs.where(~has_words))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates(docs, size=2).select(
        F.col("doc").alias("doc_id"), "n_shingles", "component_id", "kept")
