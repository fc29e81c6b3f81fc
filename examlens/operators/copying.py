"""Pairs of students who lost the same marks on the same questions: all pairs of an exam, compared in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Students of an exam who are sent to a task together, those compared at a time, and different losses compared at a time.
STUDENTS_TOGETHER = 8192
STUDENTS_AT_ONCE = 1024
LOSSES_AT_ONCE = 2048
PAIRS = pa.schema([("examid", pa.string()), ("studentid", pa.string()), ("otherstudentid", pa.string()),
                   ("shared", pa.int64()), ("similarity", pa.float64()), ("sameclass", pa.bool_())])


def answer_copying(rates: DataFrame, min_shared: int = 5, min_similarity: float = 0.5, together: int = STUDENTS_TOGETHER,
                   at_once: int = STUDENTS_AT_ONCE, losses_at_once: int = LOSSES_AT_ONCE) -> DataFrame:
    """Every two students of an exam who share enough of their lost marks.

    A loss is a question with the marks earned on it, if they are below full
    marks. ``similarity`` is the number of shared losses over that of all
    different losses of the two. Marks take few values, so even the rarest
    losses are shared by many students of a large exam and none can tell pairs
    apart beforehand. An exam's students are therefore split into parts of about
    ``together``; each two parts meet in a task, where a product of matrices
    counts the shared losses of all their pairs.
    """
    loss = ["problemnumber", "studentscore"]
    lost = rates.where("studentscore < problemscore").select("examid", "classesid", "studentid", *loss).distinct()
    order = Window.partitionBy("examid").orderBy(*loss)  # as many rows as an exam has different marks
    numbered = lost.select("examid", *loss).distinct().withColumn("loss", F.row_number().over(order) - 1)
    students = lost.join(numbered, ["examid", *loss]).groupBy("examid", "classesid", "studentid").agg(
        F.collect_list("loss").alias("losses")).where(F.size("losses") >= min_shared)
    parts = students.groupBy("examid").agg(F.ceil(F.count("*") / together).alias("parts"))
    placed = students.join(parts, "examid").withColumn("part", F.pmod(F.xxhash64("studentid"), "parts"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "examid", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "classesid", "studentid", "losses")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return similar_pairs(pa.Table.from_batches(batches), min_shared, min_similarity, at_once, losses_at_once)

    return met.groupBy("examid", "low", "high").applyInArrow(
        compare, "examid string, studentid string, otherstudentid string, shared long, similarity double, sameclass boolean")


def similar_pairs(students: pa.Table, min_shared: int, min_similarity: float, at_once: int, losses_at_once: int) -> Iterator[pa.RecordBatch]:
    """The pairs of :func:`answer_copying` between the students of part ``low`` and those of part ``high``."""
    losses = students["losses"].combine_chunks()
    size = losses.value_lengths().to_numpy()
    flat, ends = losses.flatten().to_numpy(), np.cumsum(size)
    ids, classes = (students[c].to_numpy() for c in ("studentid", "classesid"))
    exam, low, high = (students[c][0].as_py() for c in ("examid", "low", "high"))
    part, order = students["part"].to_numpy(), np.argsort(size, kind="stable")  # by size, so that whole blocks can be left out
    sides = [order[part[order] == p] for p in (low, high)]
    lows, highs = ([rows[i:i + at_once] for i in range(0, len(rows), at_once)] for rows in sides)
    # shared / (size + other - shared) >= s just where shared >= share * (size + other)
    share = min_similarity / (1 + min_similarity)

    def marked(rows: np.ndarray, start: int) -> np.ndarray:
        """A row for each student with 1 for every loss from ``start`` on."""
        n = size[rows]
        at = np.repeat(ends[rows] - np.cumsum(n), n) + np.arange(n.sum())
        row, column = np.repeat(np.arange(len(rows)), n), flat[at] - start
        here = (column >= 0) & (column < width)
        out = np.zeros((len(rows), width), np.float32)
        out[row[here], column[here]] = 1
        return out

    width = min(int(flat.max()) + 1, losses_at_once)
    for i, a in enumerate(lows):
        for j, b in enumerate(highs):
            if low == high and j < i:
                continue
            if min(size[a[-1]], size[b[-1]]) < min_similarity * max(size[a[0]], size[b[0]]):
                continue  # all of one block have too few losses for the other
            shared = sum(marked(a, start) @ marked(b, start).T for start in range(0, int(flat.max()) + 1, losses_at_once))
            least = np.maximum(min_shared, share * (size[a][:, None] + size[b][None]) - 1e-3).astype(np.float32)
            x, y = np.nonzero(shared >= least)
            both, x, y = shared[x, y].astype(np.int64), a[x], b[y]
            similarity = both / (size[x] + size[y] - both)
            kept = (similarity >= min_similarity) & ((x < y) | (low != high) | (i != j))
            x, y, both, similarity = x[kept], y[kept], both[kept], similarity[kept]
            first = np.where(ids[x] < ids[y], ids[x], ids[y])
            other = np.where(ids[x] < ids[y], ids[y], ids[x])
            yield pa.RecordBatch.from_arrays([pa.array([exam] * len(x), pa.string()), pa.array(first, pa.string()), pa.array(other, pa.string()),
                                              pa.array(both), pa.array(similarity), pa.array(classes[x] == classes[y], pa.bool_())], schema=PAIRS)
