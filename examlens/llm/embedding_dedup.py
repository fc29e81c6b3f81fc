"""Near-duplicate embeddings: spherical k-means cells, then blocked cosine products.

Every pair at or above the threshold is found. A vector is compared with the
members of its own cell, and goes as a guest to each later cell whose side of
the dividing hyperplane is near enough to hold a partner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.llm.components import connected_components, unite
from examlens.session import materialized

# Vectors the centroids are fitted on, and the most cells, whatever the table's size.
SAMPLE = 16384
MAX_CELLS = 2048
# Vectors a task holds and compares guests with.
BLOCK = 4096
# More than products of unit vectors, and distances derived from them, are off by.
ROUNDING = 1e-7
# Spreads ids over blocks, evenly spaced ones too.
MIX = np.uint64(0x9E3779B97F4A7C15)


def usable_vector(values: list | None) -> np.ndarray | None:
    """The vector in double precision, or None if it is null, empty, zero or holds null or non-finite parts."""
    if not values or None in values:
        return None
    x = np.array(values, float)
    return x + 0.0 if np.isfinite(x).all() and x.any() else None


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, digest, unit): direction of every usable vector as packed doubles, and its 128-bit digest."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("unit", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if (x := usable_vector(values)) is not None:
                    digest = xxhash.xxh128_digest(np.trim_zeros(x, "b").tobytes())
                    x = x / np.abs(x).max()
                    rows.append((i, digest, (x / np.sqrt(x @ x)).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else ([], [], []), (pa.int64(), pa.binary(), pa.binary()), strict=True)], names=schema.names)

    return vectors.select(F.col(id_col).cast("long"), vector_col).where(F.col(id_col).isNotNull()).mapInArrow(run, schema)


def matrix(units: list[bytes], size: int) -> np.ndarray:
    """One row per packed vector; shorter ones are filled up with zeros."""
    if all(len(u) == size * 8 for u in units):
        return np.frombuffer(b"".join(units)).reshape(-1, size)
    return np.stack([np.pad(np.frombuffer(u), (0, size - len(u) // 8)) for u in units])


def spherical_kmeans(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """``k`` unit centroids of the unit vectors ``x``; a cell left empty keeps its centroid."""
    centroids = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (x @ centroids.T).argmax(axis=1), x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    return centroids


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(id_col, n_links, component_id, kept) for every vector.

    Vectors are linked if their cosine is at least ``threshold``;
    ``component_id`` is the smallest id reachable by links and ``kept`` marks
    that one representative. Vectors that are null, empty, zero or hold null or
    non-finite parts link with nothing, nor do those with a null id. Vectors of unequal length compare as if
    the shorter one went on with zeros. Equal vectors are compared once, with a
    weight. Different vectors with one id count as one that links with whatever
    any of them links with; their links are added up. Other columns are left out.
    """
    units = materialized(unit_vectors(vectors, id_col, vector_col), "unit-vectors")
    distinct = materialized(
        units.groupBy("digest").agg(F.min(F.struct("id", "unit")).alias("first"), F.count("*").alias("copies"))
        .select("digest", "first.id", "first.unit", "copies"), "distinct-vectors")
    n, size = distinct.agg(F.count("*"), F.max(F.octet_length("unit"))).first()
    every = vectors.select(F.col(id_col).cast("long").alias(id_col))
    if not n:
        return every.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    size //= 8
    sample = matrix([r[0] for r in distinct.orderBy(F.xxhash64("digest")).limit(SAMPLE).select("unit").collect()], size)
    centroids = spherical_kmeans(sample, min(MAX_CELLS, len(sample), -(-n // BLOCK)))
    share = np.bincount((sample @ centroids.T).argmax(axis=1), minlength=len(centroids)) / len(sample)
    links = materialized(compare_cells(distinct, centroids, np.maximum(1, np.ceil(share * n / BLOCK)).astype(int), threshold), "vector-links")
    degree = links.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("b is not null"), "a", "b")
    classes = (
        distinct.join(degree, distinct["id"] == degree["a"], "left").join(groups, distinct["id"] == groups["node"], "left")
        .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    valid = units.join(classes, "digest").select(F.col("id").alias(id_col), "n_links", "component_id")
    others = vectors.where(~_usable(vector_col) | F.col(id_col).cast("long").isNull()).select(F.col(id_col).cast("long").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col(id_col).cast("long").alias("component_id"))
    return valid.union(others).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _usable(vector_col: str) -> F.Column:
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: F.coalesce((F.abs(v) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(x, lambda v: v != 0), F.lit(False))


def compare_cells(distinct: DataFrame, centroids: np.ndarray, blocks: np.ndarray, threshold: float) -> DataFrame:
    """(a, b, links): rows without b count a's links, by copies; the others are edges that connect linked vectors.

    Cell j's members are dealt into ``blocks[j]`` tasks. A task gets its
    members first, then, one batch at a time, the guests: members of the cell's
    later blocks, and vectors of earlier cells that can have a partner here.
    """
    spark = distinct.sparkSession
    shared = spark.sparkContext.broadcast((centroids, blocks))
    size = centroids.shape[1]
    reach = np.sqrt(max(0.0, 1 - threshold**2)) + 1e-9 if threshold > 0 else 1.0
    dealt = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("guest", T.IntegerType()),
                          T.StructField("id", T.LongType()), T.StructField("copies", T.LongType()), T.StructField("unit", T.BinaryType())])
    found = T.StructType([T.StructField(c, T.LongType()) for c in ("a", "b", "links")])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, parts = shared.value
        between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                near = matrix(rows.column(2).to_pylist(), size) @ centres.T
                home = near.argmax(axis=1)
                own = near[np.arange(len(near)), home][:, None]
                # A partner on the far side of the hyperplane between both centres needs it in reach. Centres may nearly
                # coincide, so their distance, then mostly rounding, isn't divided by.
                sent = (own - near <= reach * between[home] + ROUNDING) & (np.arange(len(centres)) > home[:, None])
                row, cell = np.nonzero(sent)
                ids = rows.column(0).to_numpy()
                block = ((ids.astype(np.uint64) * MIX) >> np.uint64(40)).astype(np.int64) % parts[home]
                out = [(np.arange(len(ids)), home, block, np.zeros(len(ids), int))]
                for r in range(int(parts.max())):
                    guest, earlier = parts[cell] > r, block > r
                    out += [(row[guest], cell[guest], np.full(guest.sum(), r), np.ones(guest.sum(), int)),
                            (np.flatnonzero(earlier), home[earlier], np.full(earlier.sum(), r), np.ones(earlier.sum(), int))]
                which, cell, block, guest = (np.concatenate(x) for x in zip(*out, strict=True))
                which = pa.array(which)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.astype("i4")) for x in (cell, block, guest)] + [rows.column(i).take(which) for i in range(3)], names=dealt.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, members = None, []

        def results(edges: np.ndarray, ids: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
            some = links > 0
            a = np.concatenate([edges[:, 0], ids[some]])
            b = pa.array(np.concatenate([edges[:, 1], ids[some]]), mask=np.arange(len(a)) >= len(edges))
            return pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(np.concatenate([edges[:, 0] * 0, links[some]]))], names=found.names)

        def against(held: tuple, ids: np.ndarray, copies: np.ndarray, x: np.ndarray, same: bool) -> pa.RecordBatch:
            """Links of the rows ``x`` with the held members; of the members among themselves if ``same``."""
            m_ids, m_copies, m = held
            near = x @ m.T >= threshold
            if same:
                np.fill_diagonal(near, False)
            row, col = np.nonzero(near)
            links = near @ m_copies
            every = np.concatenate([m_ids, ids])
            root = unite(np.arange(len(every)), col, row if same else row + len(m_ids))
            linked = np.flatnonzero(root != np.arange(len(root)))
            edges = np.stack([every[linked], every[root[linked]]], axis=1)
            if same:
                return results(edges, ids, links)
            return results(edges, every, np.concatenate([copies @ near, links]))

        def closed() -> tuple:
            ids, copies, units = (pa.concat_arrays([b.column(i) for b in members]) for i in (3, 4, 5))
            return ids.to_numpy(), copies.to_numpy(), matrix(units.to_pylist(), size)

        held = None
        for batch in batches:
            cell, block, guest = (batch.column(i).to_numpy().astype(np.int64) for i in range(3))
            key = (cell << 32 | block) * 2 + guest
            cuts = np.r_[0, np.flatnonzero(np.diff(key)) + 1, len(key)] if len(key) else np.zeros(1, int)
            for a, b in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(a, b - a)
                if key[a] // 2 != task:
                    if members:
                        held = closed()
                        yield from self_links(held, against)
                    task, members, held = key[a] // 2, [], None
                if not guest[a]:
                    members.append(part)
                    continue
                if members:
                    held, members = closed(), []
                    yield from self_links(held, against)
                for at in range(0, part.num_rows if held else 0, 1024):
                    some = part.slice(at, 1024)
                    yield against(held, some.column(3).to_numpy(), some.column(4).to_numpy(), matrix(some.column(5).to_pylist(), size), False)
        if members:
            yield from self_links(closed(), against)

    def self_links(held: tuple, against) -> Iterator[pa.RecordBatch]:
        ids, copies, x = held
        for at in range(0, len(ids), 1024):
            rows = slice(at, at + 1024)
            before = (ids[:at], copies[:at], x[:at])
            yield against((ids[rows], copies[rows], x[rows]), ids[rows], copies[rows], x[rows], True)
            if at:
                yield against(before, ids[rows], copies[rows], x[rows], False)

    return (
        distinct.select("id", "copies", "unit").mapInArrow(deal, dealt)
        .repartition("cell", "block").sortWithinPartitions("cell", "block", "guest").mapInArrow(compare, found)
    )
