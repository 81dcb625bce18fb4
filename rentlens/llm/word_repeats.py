"""Remove passages of many words that occur more than once in a corpus.

Extending repeated windows level by level, to twice the length each time, would shuffle
a row for every word at the first level.  A search over anchors replaces the levels: Spark
counts the anchors once and then compares whole windows around those that repeat.
See :mod:`rentlens.llm.repeats`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from rentlens.llm.arrays import blocks, words
from rentlens.llm.repeats import merged, portions, unpacked, with_spans, word_items


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        texts, found, out = unpacked(batch.column("text")), merged(batch.column("spans")), []
        for begin, raw, offsets in blocks(texts):
            _, first, end, by_row = words(raw, offsets)
            data, first, end = raw.tobytes(), first.tolist(), end.tolist()
            for row in range(len(offsets) - 1):
                at, stop = int(by_row[row]), int(by_row[row + 1])
                n, spans, kept = stop - at, found[begin + row], []
                for a, b in [*spans, (n, n)]:
                    kept += [data[first[i]: end[i]] for i in range(at, int(by_row[row]) + a)]
                    at = int(by_row[row]) + b
                out.append((n, sum(b - a for a, b in spans), b" ".join(kept)))
        columns = zip(*out) if out else [()] * 3
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.binary())))], names=["row", "n_words", "n_removed", "kept"])


def remove_repeated_words(docs: DataFrame, length: int = 35, seed: int = 18,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word covered by ``length`` words in a row that start anywhere else too.

    Words are runs of characters other than ASCII white space, compared unchanged;
    windows never cross documents and are judged on the input.  Returns (row,
    n_words, n_removed, kept) for each row of ``docs``: ``row`` is a struct of its
    columns other than the text and ``kept`` the kept words joined by single spaces,
    as UTF-8.  Null, empty and blank texts have no words; shorter texts stay whole;
    a repeated row loses all its long passages.  An empty table gives no rows.
    """
    rows = with_spans(docs, word_items, length, seed, id_col, text_col)
    schema = T.StructType([
        rows.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept", T.BinaryType())])
    return rows.mapInArrow(_cut, schema)


def repeated_word_report(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and a digest of the words left."""
    found = remove_repeated_words(docs.select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
