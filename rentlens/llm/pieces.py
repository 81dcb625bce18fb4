"""Encode texts with a merge-type SentencePiece vocabulary, and decode them again.

Merging works through an agenda of adjacent symbol pairs, best score first and
leftmost among equals.  Merges never join two characters that stand side by side in
no piece of the vocabulary, so texts are cut there first and each distinct part is
merged once per task.  The sentencepiece library encodes the new parts of every
Arrow batch as well; a difference stops the job.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F, types as T
from sentencepiece import sentencepiece_model_pb2

from rentlens.llm.arrays import blocks

SPACE = "▁"  # stands for a space within pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Distinct parts that a task remembers; the memory starts afresh beyond that.
REMEMBERED = 400_000


class PieceEncoder:
    """One vocabulary: merges, cuts, and the ids and texts of parts seen so far."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback
                or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE} or norm.precompiled_charsmap
                or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("only merge-type vocabularies with byte fallback and plain text are supported")
        self.score = {p.piece: (-p.score, i) for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.piece = [b"" if p.type == CONTROL else " ⁇ ".encode() if p.type == UNKNOWN
                      else bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE
                      else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        self.cuts = self._cuts()
        norm.add_dummy_prefix = False
        self.library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def _cuts(self) -> re.Pattern:
        """Matches the parts of a text that merges can't cross."""
        group: dict[str, str] = {}

        def root(c: str) -> str:
            while group.setdefault(c, c) != c:
                c = group[c]
            return c

        for piece in self.score:
            body = piece.lstrip(SPACE)
            if SPACE in body:
                return re.compile(r"(?s).+")
            for a, b in zip(body, body[1:]):
                group[root(a)] = root(b)
        classes: dict[str, list[str]] = {}
        for c in list(group):
            classes.setdefault(root(c), []).append(re.escape(c))
        runs = "|".join(f"[{''.join(c)}]+" for c in sorted(classes.values(), key=len, reverse=True) if len(c) > 1)
        return re.compile(f"(?s){SPACE}*(?:{runs}|[^{SPACE}])|{SPACE}+")

    def merge(self, part: str) -> list[int]:
        """Ids of one part, by merging its best-scored pair of neighbours until none is left."""
        symbols, score = list(part), self.score
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in score:
                agenda.append((score[pair][0], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged with another symbol
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in score:
                    heapq.heappush(agenda, (score[new][0], i, new))
            h = before[i]
            if h >= 0 and (new := symbols[h] + pair) in score:
                heapq.heappush(agenda, (score[new][0], h, new))
        out: list[int] = []
        for s in symbols:
            if s in score:
                out.append(score[s][1])
            elif s:
                out += [self.bytes[b] for b in s.encode()]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the space that encoding puts in front."""
        return self._text(ids).removeprefix(" ")

    def _text(self, ids: list[int]) -> str:
        return b"".join([self.piece[i] for i in ids]).decode("utf-8", "replace")

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Ids of each text as 32-bit integers, and the text that they decode to."""
        if len(self.ids) > REMEMBERED:
            self.ids.clear(), self.texts.clear()
        parts = [self.cuts.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = list({p for ps in parts for p in ps if p not in self.ids})
        merged = [self.merge(p) for p in new]
        if merged != self.library.encode(new, num_threads=1):
            raise RuntimeError("the merges differ from those of the sentencepiece library")
        for p, ids in zip(new, merged):
            self.ids[p], self.texts[p] = np.array(ids, np.int32).tobytes(), self._text(ids)
        ids, back = self.ids.__getitem__, self.texts.__getitem__
        return ([b"".join(map(ids, ps)) for ps in parts],
                ["".join(map(back, ps)).removeprefix(" ") for ps in parts])


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encode(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for first, _, offsets in blocks(batch.column("text")):
                part = batch.slice(first, len(offsets) - 1)
                ids, back = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(back, pa.string())],
                    names=["row", "n_tokens", "ids", "decoded"])
    return encode


def encode_pieces(docs: DataFrame, model_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Piece ids of every text, and the text they decode to.

    ``model_path`` is read on the driver and defaults to ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.  Returns (row, n_tokens, ids, decoded) for each
    row of ``docs``, ``row`` being a struct of its columns other than the text.  No begin
    or end ids are added.  Null and empty texts have no ids and decode to an empty text.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = T.StructType([
        rows.schema["row"], T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(_encode(model), schema)


def piece_report(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the decoded text."""
    found = encode_pieces(docs.select("doc_id", "text"), model_path)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("row.doc_id", "n_tokens", F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
