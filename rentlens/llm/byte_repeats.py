"""Remove passages of many bytes that occur more than once in a corpus.

The classical way sorts all suffixes of the corpus by prefix doubling: positions
are ranked by their first bytes, then again and again by the pair of ranks at
growing offsets, until ranks are unique or the wanted length is reached.  That would
shuffle a row for every byte in each round, so a search over anchors replaces it: Spark
counts the anchors once and then compares whole windows around those that repeat.
See :mod:`rentlens.llm.repeats`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from rentlens.llm.repeats import byte_items, merged, portions, unpacked, with_spans


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        out = []
        for text, spans in zip(unpacked(batch.column("text")).to_pylist(), merged(batch.column("spans"))):
            at, kept = 0, []
            for start, end in spans:
                kept.append(text[at:start])
                at = end
            kept.append(text[at:])
            out.append((len(text), sum(b - a for a, b in spans), len(spans), b"".join(kept)))
        columns = zip(*out) if out else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, length: int = 200, seed: int = 100,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts anywhere else too.

    Texts are UTF-8 bytes, strings never cross documents, and all strings are judged
    on the input.  Returns (row, n_bytes, n_removed, n_spans, kept) for each row of
    ``docs``: ``row`` is a struct of its columns other than the text and ``kept`` the
    remaining bytes.  Null and empty texts keep nothing and count zero bytes; texts
    shorter than ``length`` stay whole; a repeated row loses all its long strings,
    as its copy holds them too.  An empty table gives no rows.
    """
    rows = with_spans(docs, byte_items, length, seed, id_col, text_col)
    schema = T.StructType([
        rows.schema["row"], T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])
    return rows.mapInArrow(_cut, schema)


def repeated_byte_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes and runs removed, and a digest of what is left."""
    found = remove_repeated_bytes(docs.select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
