"""SimHash near-duplicates: word-shingle fingerprints joined by walking binary tries in pairs.

Two fingerprints within ``d`` bits agree on at least four of any ``d + 4``
blocks of bits. For each choice of four blocks there is a trie that reads
those blocks first, so both fingerprints walk down the same top path without
an error. Spark deals out the subtrees below the top paths, and each task
walks pairs of nodes down the rest, adding up the bits that differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.llm.components import connected_components, roots_of, unite
from examlens.session import materialized

SEED = 42
# For each byte value, its eight bits as the bytes of one 64-bit integer.
BIT_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
# Node pairs walked at once; more are put off, so that memory stays bounded.
PAIRS_AT_ONCE = 1 << 20
# Fingerprints read before the complete subtrees among them are walked.
ROWS_AT_ONCE = 1 << 17


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; no words give 0."""
    words = text.lower().split()  # of bytes: letters A-Z and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(r), SEED) for r in runs], ">u8")
    lanes = BIT_LANES[hashes.view(np.uint8)].reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, fingerprint long) of every whole text; null texts count as empty."""
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=schema.names)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(run, schema)


def block_orders(max_distance: int) -> list[np.ndarray]:
    """For each choice of four blocks, the bit positions with those blocks' bits first."""
    blocks = np.array_split(np.arange(64), max_distance + 4)
    return [
        (np.concatenate([blocks[i] for i in top]), np.concatenate([b for i, b in enumerate(blocks) if i not in top]))
        for top in combinations(range(max_distance + 4), 4)
    ]


def _pick(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    out = np.zeros(len(bits), np.int64)
    for i in at:
        out = out << 1 | bits[:, i]
    return out


def walk_pairs(subtree: np.ndarray, rest: np.ndarray, width: int, max_distance: int) -> np.ndarray:
    """Root position of every fingerprint's linked set, over subtrees sorted by their remaining bits.

    A node is a range of rows. A pair of nodes goes down bit by bit; a pair
    whose sides differ in more than ``max_distance`` bits so far is dropped
    with everything below it.
    """
    parent = np.arange(len(rest))
    starts = np.flatnonzero(np.r_[True, subtree[1:] != subtree[:-1]])
    ends = np.r_[starts[1:], len(rest)]
    many = ends - starts > 1
    s, e = starts[many], ends[many]
    todo = [(width - 1, s, e, s, e, np.zeros(len(s), np.int8))]
    ones = {}
    while todo:
        bit, a, a2, b, b2, errors = todo.pop()
        if not len(a):
            continue
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(bit, *(x[:half] for x in (a, a2, b, b2, errors))), (bit, *(x[half:] for x in (a, a2, b, b2, errors)))]
            continue
        if bit < 0:
            parent = unite(parent, a, b)
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum(rest >> bit & 1)]
        upto = ones[bit]
        am, bm = a2 - (upto[a2] - upto[a]), b2 - (upto[b2] - upto[b])
        own = a == b
        below = [(a, am, b, bm, errors), (am, a2, bm, b2, errors), (a, am, bm, b2, errors + 1), (am, a2, b[:], bm, errors + 1)]
        sides = []
        for k, (p, p2, q, q2, err) in enumerate(below):
            keep = (p2 > p) & (q2 > q) & (err <= max_distance)
            keep &= ~own if k == 3 else ((p != q) | (p2 - p > 1))  # a node with itself: once, and only if it holds two
            sides.append([x[keep] for x in (p, p2, q, q2, err)])
        todo.append((bit - 1, *(np.concatenate(x) for x in zip(*sides, strict=True))))
    return roots_of(parent)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``max_distance`` bits of each other.

    ``distinct`` holds (fingerprint, first), one row per fingerprint; edges
    name ``first``. Each subtree gives at most one edge per fingerprint in it,
    enough to connect its linked sets, never all pairs.
    """
    orders = block_orders(max_distance)
    spread = T.StructType([T.StructField(c, T.LongType()) for c in ("trie", "top", "rest", "first")])
    pair = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    width = max(len(x[1]) for x in orders)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype(">i8").view(np.uint8)).reshape(-1, 64).astype(np.int64)
            for k, (top, rest) in enumerate(orders):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bits), k)), pa.array(_pick(bits, top)), pa.array(_pick(bits, rest)), batch.column(1)],
                    names=spread.names,
                )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 4), np.int64)

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            if len(rows) > 1:
                new = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
                root = walk_pairs(np.cumsum(new), rows[:, 2], width, max_distance)
                linked = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(rows[linked, 3]), pa.array(rows[root[linked], 3])], names=pair.names)

        waiting, n = [held], 0
        for batch in batches:
            waiting.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
            n += batch.num_rows
            if n >= ROWS_AT_ONCE:
                rows = np.concatenate(waiting)
                last = np.flatnonzero((rows[:, :2] == rows[-1, :2]).all(axis=1))[0]  # its subtree may go on
                yield from links(rows[:last])
                waiting, n = [rows[last:]], 0
        yield from links(np.concatenate(waiting))

    return (
        distinct.select("fingerprint", "first").mapInArrow(deal, spread)
        .repartition("trie", "top").sortWithinPartitions("trie", "top", "rest").mapInArrow(walk, pair)
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable by links, itself
    included. Texts without words share fingerprint 0. Copies of a fingerprint
    are joined as one, so a large group of copies costs one row. Repeated rows
    are kept; a row with a null id is dropped; other columns are left out.
    """
    prints = materialized(fingerprints(docs, shingle, id_col, text_col).where(F.col(id_col).isNotNull()), "fingerprints")
    distinct = materialized(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_distance), "a", "b")
    classes = distinct.join(groups, distinct["first"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")
