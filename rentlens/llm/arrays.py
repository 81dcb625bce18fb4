"""Vectorised text helpers for Arrow batches: bytes, words and 64-bit names.

Texts of a batch are laid end to end in one numpy array, so each step is a
handful of array operations instead of a Python loop over documents.  Blocks
hold about ``BLOCK_BYTES`` of text, which bounds memory whatever the batch size;
a single longer text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240229)
BYTE_NAMES = _rng.integers(1, 2**64, 256, dtype=np.uint64, endpoint=False)
_C1, _C2, _C3 = (np.uint64(c) for c in (
    0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_S32, _S29 = np.uint64(32), np.uint64(29)

# White space between words: space, tab, line feed, vertical tab, form feed, return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: The same and every other ASCII character that is no letter or digit.
IS_MARK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES,
           ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, offsets) for runs of rows of about ``size`` bytes.

    Null texts count as empty.  ``offsets`` has one entry more than there are rows.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, raw[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def pair_names(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit name for each ordered pair of names."""
    x = a * _C1
    x ^= x >> _S32
    x += b
    x *= _C2
    x ^= x >> _S29
    return x


def window_names(x: np.ndarray, length: int) -> np.ndarray:
    """Names of all windows of ``length`` items, by doubling the named length."""
    span = 1
    while span * 2 <= length:
        x, span = pair_names(x[:-span], x[span:]), span * 2
    if span < length:
        x = pair_names(x[: len(x) - (length - span)], x[length - span:])
    return x


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest item of every window of ``width`` items."""
    span = 1
    while span * 2 <= width:
        x, span = np.minimum(x[:-span], x[span:]), span * 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span:]) if span < width else x


def words(raw: np.ndarray, offsets: np.ndarray, lower: bool = False, gaps: np.ndarray = IS_SPACE,
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block: their 64-bit names, first bytes, ends, and word offsets by row.

    Words are maximal runs of bytes outside ``gaps`` and never cross rows.
    """
    if not len(raw):
        empty = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), empty, empty, np.zeros(len(offsets), np.int64)
    inside = ~gaps[raw]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(raw))]
    starts[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[cuts - 1] = inside[cuts - 1]
    first = np.flatnonzero(starts)
    end = np.flatnonzero(ends) + 1
    names = span_names(LOWER[raw] if lower else raw, first, end)
    return names, first, end, np.searchsorted(first, offsets)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse."""
    base = int(_C3)
    up = np.full(n, base, np.uint64)
    down = np.full(n, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_UP, _DOWN = _powers(BLOCK_BYTES + 1)


def running_names(x: np.ndarray, length: int) -> np.ndarray:
    """Names of all windows of ``length`` items, as differences of one running polynomial sum.

    A long window costs no more than a short one.  ``x`` holds 64-bit names of the items.
    """
    if len(x) < length:
        return np.zeros(0, np.uint64)
    up, down = (_UP, _DOWN) if len(x) < len(_UP) else _powers(len(x) + 1)
    sums = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x * up[: len(x)], out=sums[1:])
    names = sums[length:] - sums[:-length]
    names *= down[: len(names)]
    names ^= names >> _S32
    names *= _C1
    names ^= names >> _S29
    return names


def span_names(raw: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit names of byte spans: differences of one running polynomial sum."""
    up, down = (_UP, _DOWN) if len(raw) < len(_UP) else _powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_NAMES[raw] * up[: len(raw)], out=sums[1:])
    x = (sums[end] - sums[first]) * down[first]
    x ^= x >> _S32
    x *= _C1
    x ^= x >> _S29
    return x
