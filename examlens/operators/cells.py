"""Score cells: the current score of each (exam, student, question).

Marking files may be loaded twice, re-marked later (a correction file with a
later ``loadedat``) or arrive months late. A *cell* is
(examid, studentid, problemnumber); its current row is the one with the
greatest ``loadedat``. Rows sharing a cell and ``loadedat`` are copies, so the
choice is deterministic whatever the row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["examid", "studentid", "problemnumber"]


def current_cells(problem_scores: DataFrame, carry: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """Latest row of every cell, blank (NULL score) cells included, with the columns in ``carry`` besides.

    ``max`` of a struct led by ``loadedat`` picks the newest row per cell.
    Names lose leading and trailing U+0020 spaces only (an ideographic space
    is part of the name). ``parts`` is the number of tasks, by default Spark's.
    """
    # One shuffle of the score rows, keyed by student and exam: the cell
    # dedupe, the per-student totals, the join to the roster and the
    # per-student mastery sums all group on a superset of this key, so none
    # of them shuffles the rows again. A student's cells are bounded by the
    # paper length, so the key cannot be skewed.
    by_student = problem_scores.repartition(*([parts] if parts else []), "examid", "studentid")
    latest = by_student.groupBy(*CELL_KEY).agg(
        F.max(F.struct("loadedat", "studentscore", "studentname", *carry)).alias("_cur")
    )
    return latest.select(
        *CELL_KEY,
        F.btrim(F.col("_cur.studentname"), F.lit(" ")).alias("studentname"),
        F.col("_cur.studentscore").alias("studentscore"),
        F.col("_cur.loadedat").alias("loadedat"),
        *(F.col(f"_cur.{c}").alias(c) for c in carry),
    )


def scored_cells(cells: DataFrame) -> DataFrame:
    """The current cells that hold a score: examid, studentid, problemnumber, studentname, studentscore, loadedat.

    Scores above the marks, unknown students and numbers not on the paper are
    kept; :func:`score_cell_rejects` reports them.
    """
    return cells.where(F.col("studentscore").isNotNull()).select(*CELL_KEY, "studentname", "studentscore", "loadedat")


def clean_score_cells(problem_scores: DataFrame) -> DataFrame:
    """One row per non-blank current cell of loaded score rows."""
    return scored_cells(current_cells(problem_scores))


def merged_cells(loaded: DataFrame, sheet: DataFrame) -> DataFrame:
    """Cells of both sources; one that both have is taken from ``loaded``."""
    told = loaded.withColumn("first", F.lit(True)).unionByName(sheet.withColumn("first", F.lit(False)))
    best = told.groupBy(*CELL_KEY).agg(F.max(F.struct("first", "studentname", "studentscore", "loadedat")).alias("_c"))
    return best.select(*CELL_KEY, "_c.studentname", "_c.studentscore", "_c.loadedat")


def score_cell_rejects(cells: DataFrame, student: DataFrame, exam_question: DataFrame) -> DataFrame:
    """Current cells failing a check, with the first failing reason.

    ``cells`` are the current rows of :func:`current_cells` (blank included).
    Reasons, in order: blank_score, unknown_student, no_class, not_on_paper,
    out_of_range (below 0 or above the question's marks).
    """
    reg = student.select(
        "studentid", F.lit(True).alias("_known"), F.col("classesid").isNotNull().alias("_has_class")
    )
    paper = exam_question.groupBy(
        "examid", F.col("questionno").alias("problemnumber")
    ).agg(F.max("score").alias("_marks"), F.max(F.lit(True)).alias("_on_paper"))
    j = cells.join(reg, "studentid", "left").join(paper, ["examid", "problemnumber"], "left")
    s = F.col("studentscore")
    reason = (
        F.when(s.isNull(), "blank_score")
        .when(F.col("_known").isNull(), "unknown_student")
        .when(~F.col("_has_class"), "no_class")
        .when(F.col("_on_paper").isNull(), "not_on_paper")
        .when((s < 0) | (s > F.col("_marks")), "out_of_range")
    )
    return (
        j.select(*CELL_KEY, "studentscore", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
