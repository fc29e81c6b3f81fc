"""Exact top-k inner products: global score histograms narrowed until each query's kth score is known."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.session import materialized, run_dir

# Queries that are sent to all tasks at once, histogram bins per pass, and candidates scored at a time.
QUERIES_AT_ONCE = 2048
BINS = 1024
ROWS_AT_ONCE = 1024
# Up to here doubles hold every whole number.
EXACT = 2.0**53


def scaled_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, size, norm, whole): floor(scale * x) of every part as packed doubles.

    Vectors that are null or hold null or non-finite parts are left out; an
    empty vector has inner product 0 with any other.
    """
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("size", T.IntegerType()), T.StructField("norm", T.DoubleType()), T.StructField("whole", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if i is not None and values is not None and None not in values:
                    x = np.floor(np.array(values, float) * scale)
                    if np.isfinite(x).all():
                        rows.append({"id": i, "size": len(x), "norm": float(np.linalg.norm(x)), "whole": x.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("id", pa.int64()), ("size", pa.int32()), ("norm", pa.float64()), ("whole", pa.binary())]))

    return vectors.select(F.col(id_col).cast("long"), vector_col).mapInArrow(run, schema)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id_col, score): each query's ``k`` highest scores among all vectors but its own.

    The score is the inner product of floor(scale * part), a whole number.
    Equal scores go to the smaller id; with fewer than ``k`` candidates all are
    returned. Shorter vectors count as if zeros followed. A query id that
    occurs twice is asked once, with the vector of the larger norm; repeated
    candidate rows are candidates of their own.

    Queries are taken in blocks of bounded size. Every pass scores all vectors
    and narrows the range that holds each query's kth score; a task reports
    only its highest bins that hold ``k`` scores, which can't miss it.
    """
    spark = vectors.sparkSession
    data = materialized(scaled_vectors(vectors, scale, id_col, vector_col), "scaled-vectors")
    asked = materialized(
        scaled_vectors(queries, scale, id_col, vector_col).groupBy("id").agg(F.max(F.struct("norm", "whole")).alias("x"))
        .select("id", "x.*"), "scaled-queries")
    size, norm = data.agg(F.max("size"), F.max("norm")).first()
    found, after = run_dir(spark, "top-scores"), None
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("rank", T.IntegerType()), T.StructField(id_col, T.LongType()), T.StructField("score", T.LongType())])
    spark.createDataFrame([], schema).write.parquet(found)
    while size is not None:
        rest = asked if after is None else asked.where(F.col("id") > after)
        block = rest.orderBy("id").limit(QUERIES_AT_ONCE).collect()
        if not block:
            break
        after = block[-1]["id"]
        _search(data, block, size, norm, k, id_col).write.mode("append").parquet(found)
    return spark.read.schema(schema).parquet(found)


def _search(data: DataFrame, block: list, size: int, norm: float, k: int, id_col: str) -> DataFrame:
    spark = data.sparkSession
    size = max(size, *(len(r["whole"]) // 8 for r in block), 1)
    bound = np.floor(np.array([r["norm"] for r in block]) * norm * (1 + 1e-12)) + 2
    exact = float if bound.max() < EXACT else np.longdouble  # the latter hold whole numbers up to 2^64, and so any score
    bound = bound.astype(exact)
    ids = np.array([r["id"] for r in block])
    fill = lambda raw: np.pad(np.frombuffer(raw), (0, size - len(raw) // 8))
    asked = np.stack([fill(r["whole"]) for r in block])
    low, high, above = -bound, bound, np.zeros(len(ids), np.int64)  # the kth score is in [low, high), with `above` scores over it

    def scores(batches: Iterator[pa.RecordBatch], state) -> Iterator[tuple]:
        query = state.value[1].astype(exact)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                x = np.stack([fill(r) for r in rows.column(1).to_pylist()]).astype(exact)
                found = query @ x.T
                found[state.value[0][:, None] == rows.column(0).to_numpy()[None]] = -np.inf  # its own row
                yield found, rows.column(0).to_numpy()

    while (high - low).max() > 1:
        state = spark.sparkContext.broadcast((ids, asked, low, np.floor((high - low) / BINS) + 1, high, above))

        def histogram(batches: Iterator[pa.RecordBatch], state=state) -> Iterator[pa.RecordBatch]:
            _, _, lows, width, highs, over = state.value
            counts = np.zeros(len(lows) * BINS, np.int64)
            base = np.arange(len(lows)) * BINS
            for found, _ in scores(batches, state):
                row, col = np.nonzero((found >= lows[:, None]) & (found < highs[:, None]))
                bins = ((found[row, col] - lows[row]) // width[row]).astype(np.int64)
                counts += np.bincount(base[row] + bins, minlength=len(counts))
            counts = counts.reshape(-1, BINS)[:, ::-1]
            before = np.cumsum(counts, axis=1) - counts
            query, at = np.nonzero((counts > 0) & (before < (k - over)[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(BINS - 1 - at), pa.array(counts[query, at])], names=["q", "bin", "n"])

        upto = Window.partitionBy("q").orderBy(F.desc("bin"))
        least = Window.partitionBy("q")
        need = spark.createDataFrame([(i, int(k - a)) for i, a in enumerate(above)], "q long, need long")
        kth = (
            data.select("id", "whole").mapInArrow(histogram, "q long, bin long, n long")
            .groupBy("q", "bin").agg(F.sum("n").alias("n")).join(need, "q")
            .withColumn("before", F.sum("n").over(upto) - F.col("n")).where("before < need")
            .withColumn("last", F.min("bin").over(least)).where("bin = last")
            .select("q", "bin", "before").collect()
        )
        width = state.value[3]
        seen = np.zeros(len(ids), bool)
        for q, b, before in kth:
            seen[q] = True
            low[q] += b * width[q]
            high[q] = min(high[q], low[q] + width[q])
            above[q] += before
        high[~seen] = low[~seen]  # no candidates
        state.unpersist()

    final = spark.sparkContext.broadcast((ids, asked, low))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of every task: all scores above the kth, and the k smallest ids that have just that score."""
        kept = [np.zeros((0, 3), np.int64)]
        for found, candidates in scores(batches, final):
            row, col = np.nonzero((found >= final.value[2][:, None]) & np.isfinite(found))
            kept.append(np.stack([row, found[row, col].astype(np.int64), candidates[col]], axis=1))
            if sum(map(len, kept)) > 1 << 18:
                kept = [best(np.concatenate(kept))]
        rows = best(np.concatenate(kept))
        yield pa.RecordBatch.from_arrays([pa.array(final.value[0][rows[:, 0]]), pa.array(rows[:, 2]), pa.array(rows[:, 1])], names=["query_id", id_col, "score"])

    def best(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        start = np.searchsorted(rows[:, 0], rows[:, 0])
        return rows[np.arange(len(rows)) - start < k]

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (
        data.select("id", "whole").mapInArrow(chosen, f"query_id long, {id_col} long, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
    )
