"""SentencePiece encoding by the unigram model: the best segmentation of each unit over a piece trie.

No piece reaches from a word into the white space after it, so a text falls into units (spaces
and the word that follows) that can be segmented one by one.  Each distinct unit of a task is
segmented once; all new units of a batch go through the Viterbi search together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .pieces import MARKER, OWN_MARKER, Pieces, lattice, load_pieces

PIECE_FILE = "piece_bpe_32k.model"
_UNIT = re.compile(rb" *[^ ]+| +")
#: Segmented units that a task keeps for reuse, and bytes of text that it works on at once.
KEPT_UNITS, AT_ONCE = 400_000, 2_000_000


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def segment(pieces: Pieces, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Piece IDs of the best segmentation of all units, one after the other, and how many each has."""
    if not units:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    g = lattice(pieces, units)
    gain = np.where(g.piece >= 0, pieces.scores[g.piece], pieces.unknown_score)
    best, came = np.full(len(g.data), -np.inf), np.zeros(len(g.data), np.int64)
    best[g.first] = 0.0
    for a, b in zip(g.steps[:-1], g.steps[1:], strict=True):
        s = g.start[a:b]
        to, score = s + g.length[a:b], best[s] + gain[a:b]
        better = score > best[to]
        to = to[better]
        best[to], came[to] = score[better], np.arange(a, b)[better]
    unit, at, back = np.arange(len(units)), g.last.copy(), []
    while len(unit):
        unit, at = unit[at > g.first[unit]], at[at > g.first[unit]]
        edge = came[at]
        back.append((unit, edge))
        at = g.start[edge]
    unit, edge = (np.concatenate(x) for x in zip(*back[::-1], strict=True))
    order = np.argsort(unit, kind="stable")
    unit, edge = unit[order], edge[order]
    # A character without a piece becomes its bytes.
    ids, unknown = g.piece[edge], g.piece[edge] < 0
    if unknown.any():
        raw = [g.data[g.start[e] : g.start[e] + g.length[e]].tobytes().replace(OWN_MARKER, MARKER) for e in edge[unknown]]
        times = np.ones(len(ids), np.int64)
        times[unknown] = [len(r) for r in raw]
        unit, ids, spread = np.repeat(unit, times), np.repeat(ids, times), np.repeat(unknown, times)
        ids[spread] = pieces.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    return ids, np.bincount(unit, minlength=len(units))


class Encoder:
    """Encodes and decodes texts, keeping the segmentation of units seen before."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.surface = np.frombuffer(b"".join(pieces.surface), np.uint8)
        self.widths = np.fromiter(map(len, pieces.surface), np.int64)
        self.offsets = np.cumsum(self.widths) - self.widths
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece IDs of all texts, one after the other, and how many each text has.  An empty text has none."""
        if len(self.known) > KEPT_UNITS:
            self._forget()
        units, sizes = [], []
        for text in texts:
            raw = text.encode()
            if not raw:
                sizes.append(0)
                continue
            own = (b" " + raw).split(b" ")[1:] if b"  " not in raw and raw[:1] != b" " and raw[-1:] != b" " else None
            own = [b" " + w for w in own] if own is not None else _UNIT.findall(b" " + raw)
            sizes.append(len(own))
            units += own
        fresh = list(set(units).difference(self.known))
        if fresh:
            ids, counts = segment(self.pieces, [u.replace(MARKER, OWN_MARKER).replace(b" ", MARKER) for u in fresh])
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        which = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        counts = self.counts[which]
        ids = self.ids[spans((np.cumsum(self.counts) - self.counts)[which], counts)]
        return ids, _sums(counts, np.array(sizes, np.int64))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts again: byte pieces become their bytes, markers become spaces, the first space goes."""
        widths = self.widths[ids]
        data = self.surface[spans(self.offsets[ids], widths)].tobytes()
        ends = np.cumsum(_sums(widths, counts)).tolist()
        return [data[a:b][1:].decode() for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of all spans, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``sizes`` values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def slices(texts: list[str | None], most: int = AT_ONCE) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of about ``most`` characters."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def encode_documents(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: its ID, n_tokens, n_byte_tokens, round_trip and tokens.

    ``round_trip`` says whether the tokens decode to exactly the same text.  A null text has null
    tokens and counts of 0; an empty one has no tokens.  Rows are independent of each other, and
    other columns are ignored.
    """
    pieces = load_pieces(model_file or default_model())
    kind = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField(id_col, kind),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_byte_tokens", T.LongType()),
            T.StructField("round_trip", T.BooleanType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType())),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Encoder(pieces)
        is_byte = np.isin(np.arange(len(pieces.surface)), pieces.byte_ids)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                part = texts[a:b]
                given = [t or "" for t in part]
                ids, counts = coder.encode(given)
                back = coder.decode(ids, counts)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                missing = pa.array([t is None for t in part])
                yield pa.record_batch(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array(counts),
                        pa.array(_sums(is_byte[ids].astype(np.int64), counts)),
                        pa.array([x == y for x, y in zip(given, back, strict=True)]),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)), mask=missing),
                    ],
                    names=schema.names,
                )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(encode, schema)
