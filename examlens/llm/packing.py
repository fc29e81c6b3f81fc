"""Packing tokenised documents into training sequences: vector best-fit.

Documents are tokenised where they are read, cut into pieces of at most one
sequence, and the pieces, largest first, go to the open sequence that fits
them best under three capacities: tokens, documents and attention cost.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pieces packed together; bounds a task's memory and the sequences searched.
PIECES_AT_ONCE = 16384
# How byte-level tokenizers split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct text chunks whose ids a Python worker remembers.
CHUNKS_KEPT = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteBpeEncoder:
    """Ids of a byte-level BPE tokenizer, remembering the ids of each distinct space-separated chunk.

    A single space between two other characters that aren't white space always
    starts a new word for such a tokenizer, so chunks can be encoded one by
    one. Texts with any other run of white space beside a space are encoded
    whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        byte, vocab = byte_letters(), spec["model"]["vocab"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("the vocabulary's ids must follow the order of its merges")
        ranks = {bytes(byte[c] for c in t): i for t, i in vocab.items() if t not in special}
        self.encoding = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.known: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def encode(self, text: str) -> bytes:
        """A text's ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        try:
            ids = [self.known[c] for c in rest]
        except KeyError:
            if len(self.known) > CHUNKS_KEPT:
                self.known = {}
            for c in rest:
                if c not in self.known:
                    whole = c and not c[0].isspace() and not c[-1].isspace()
                    self.known[c] = self._ids(" " + c) if whole else None
            ids = [self.known[c] for c in rest]
        if rest and (None in ids or not first or first[-1].isspace()):
            return self._ids(text)
        return self._ids(first) + b"".join(ids)


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every document's ids, ``end_id`` appended, into pieces of at most ``capacity``.

    Returns (id_col, piece, start, length, token_ids); ``token_ids`` holds
    little-endian unsigned 32-bit ids. Only the first piece of a longer
    document may be short. A null text counts as empty and gives the end id
    alone; repeated rows give repeated pieces; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([
        T.StructField(id_col, id_type), T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("token_ids", T.BinaryType()),
    ])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteBpeEncoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                which, piece, start, length, ids = [], [], [], [], []
                for row, raw in enumerate(map(encoder.encode, (x or "" for x in rows.column(1).to_pylist()))):
                    raw += end
                    n = len(raw) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                        which.append(row)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        ids.append(raw[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(which, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names,
                )

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int, max_docs: int, max_cost: float,
             weights: tuple = (1.0, 0.01, 0.01)) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence number and its place there.

    Pieces go largest first. A sequence has room for ``capacity`` tokens,
    ``max_docs`` pieces and ``max_cost`` attention cost (the sum of squared
    lengths). Of the open sequences that keep every limit, the one whose
    remaining room, as a weighted share of each capacity, has the smallest norm
    once the piece is in takes it; sequences with equal room are one choice.
    """
    full = np.array([capacity, max_docs, max_cost], float)
    weight = np.array(weights)
    rooms = np.zeros((64, 3))  # the remaining capacities of each kind of open sequence
    stacks: list[list[int]] = []  # the sequences that have just that room
    index: dict[tuple, int] = {}
    fill: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    shortest = int(lengths.min()) if len(lengths) else 0
    open_kinds = np.zeros(64, bool)
    for i in np.argsort(-lengths, kind="stable"):
        n = int(lengths[i])
        need = np.array([n, 1, n * n], float)
        k = len(stacks)
        left = rooms[:k] - need
        score = np.where((left >= 0).all(axis=1) & open_kinds[:k], ((left / full) ** 2) @ weight, np.inf)
        best = int(score.argmin()) if k else -1
        if k and score[best] < np.inf:
            where = stacks[best].pop()
            open_kinds[best] = bool(stacks[best])
            room = tuple(left[best])
        else:
            where = len(fill)
            fill.append(0)
            room = tuple(full - need)
        sequence[i], offset[i] = where, fill[where]
        fill[where] += n
        if room[0] >= shortest and room[1] >= 1:
            if room not in index:
                if k == len(rooms):
                    rooms, open_kinds = np.concatenate([rooms, rooms * 0]), np.concatenate([open_kinds, open_kinds & False])
                index[room] = k
                rooms[k] = room
                stacks.append([])
            stacks[index[room]].append(where)
            open_kinds[index[room]] = True
    return sequence, offset


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = 1024, max_docs: int = 1024,
         max_cost: float | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, using few sequences of at most ``capacity`` tokens.

    Full pieces take a sequence each; the rest are packed by :func:`best_fit`
    among ``PIECES_AT_ONCE`` at a time. Adaptive execution decides how many
    tasks share the pieces. ``max_cost`` defaults to what one piece of full
    length costs. Pieces longer than ``capacity`` are an error; an empty table
    gives an empty one.
    """
    cost = float(capacity) ** 2 if max_cost is None else max_cost
    added = [x for x in ("sequence_id", "offset") if x in pieces.columns]
    pieces = pieces.drop(*added)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    at = pieces.columns.index(length_col)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def done() -> Iterator[pa.RecordBatch]:
            nonlocal following, waiting
            table = pa.Table.from_batches(waiting).combine_chunks()
            waiting = []
            lengths = table.column(at).to_numpy()
            if lengths.max() > capacity or lengths.max() ** 2 > cost:
                raise ValueError(f"a piece of {lengths.max()} tokens exceeds a sequence")
            sequence, offset = best_fit(lengths, capacity, max_docs, cost)
            table = table.append_column("sequence_id", pa.array(sequence + following)).append_column("offset", pa.array(offset))
            following += int(sequence.max()) + 1
            yield from table.to_batches()

        for batch in batches:
            for start in range(0, batch.num_rows, PIECES_AT_ONCE):
                waiting.append(batch.slice(start, PIECES_AT_ONCE))
                if sum(x.num_rows for x in waiting) >= PIECES_AT_ONCE:
                    yield from done()
        if waiting and sum(x.num_rows for x in waiting):
            yield from done()

    return pieces.hint("rebalance", *[F.col(x) for x in pieces.columns if x != "token_ids"][:2]).mapInArrow(placed, schema)
