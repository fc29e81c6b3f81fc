"""Roster, exam context, the paper and per-question score rates.

A *class* is (examid, classesid); every class-level result is keyed by it, so
one job serves any number of exams and classes. Paper-level results are keyed
by examid alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions.numeric import ratio
from examlens.functions.plan import sum_of_marks, worst_rank

CLASS = ["examid", "classesid"]


def student_totals(cells: DataFrame, student: DataFrame) -> DataFrame:
    """Per exam and registered student with a class: class, school, name, total, and ``marks`` by question number.

    Cells are summed per (examid, studentid) first (partial aggregation, so
    the join with the register sees one row per student and exam), then
    joined to the register; students without a class, or unknown to it, drop
    out.
    """
    number = F.col("problemnumber")
    per_student = cells.groupBy("examid", "studentid").agg(
        sum_of_marks("studentscore").alias("totalscore"),
        F.min("studentname").alias("studentname"),
        F.map_from_entries(F.collect_list(F.when(number.isNotNull(), F.struct(number, "studentscore")))).alias("marks"),
    )
    register = student.where(F.col("classesid").isNotNull()).select("studentid", "classesid", "schoolid")
    return per_student.join(register, "studentid")


def ranked_roster(totals: DataFrame) -> DataFrame:
    """:func:`student_totals` with each student's class rank.

    ``classrank`` counts classmates with a total at least as high, so
    ties share the worst place. Columns: examid, studentid, classesid,
    schoolid, studentname, totalscore, classrank. Ranking reads ``totals``
    twice, so store them first if they come from many score rows.
    """
    return worst_rank(totals, CLASS, "totalscore", "classrank").select(
        "examid", "studentid", "classesid", "schoolid", "studentname", "totalscore", "classrank"
    )


def class_roster(cells: DataFrame, student: DataFrame) -> DataFrame:
    """Per exam and registered student with a class: total and class rank (see :func:`ranked_roster`)."""
    return ranked_roster(student_totals(cells, student))


def class_context(roster: DataFrame) -> DataFrame:
    """Distinct (examid, schoolid, classesid) sitting each exam."""
    return roster.select("examid", "schoolid", "classesid").distinct()


def target_scores(roster: DataFrame, exam: DataFrame, step: float = 5.0) -> DataFrame:
    """Next target: total + step, capped at the paper total when that is known."""
    totals = exam.select(F.col("id").alias("examid"), "examtotalscore")
    target = F.col("totalscore") + F.lit(step)
    cap = F.col("examtotalscore")
    return roster.join(totals, "examid", "left").select(
        "examid", "studentid", "totalscore",
        F.when(target > cap, cap).otherwise(target).alias("targetscore"),
    )


def exam_papers(exam_question: DataFrame, context: DataFrame) -> DataFrame:
    """The questions on each scored exam's paper."""
    return exam_question.join(context.select("examid"), "examid", "left_semi").select(
        "examid",
        F.col("id").alias("problemid"),
        F.col("questionno").alias("problemnumber"),
        F.col("score").alias("problemscore"),
    )


def student_cells(totals: DataFrame) -> DataFrame:
    """The marks in :func:`student_totals`, a row for each, with the student's class, name and total."""
    return totals.select("examid", "studentid", "classesid", "studentname", "totalscore", F.explode("marks").alias("problemnumber", "studentscore"))


def problem_rates(cells: DataFrame, roster: DataFrame, papers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each roster student's score and rate on each question of the paper.

    Cells of non-roster students and numbers not on the paper give no row.
    Carries the roster's classesid, studentname and totalscore so that later
    steps never join back to the roster. ``problemrate`` is NULL when the
    question is worth 0 marks; rates above 1 are kept. Columns in ``carry``
    come along from the cells.
    """
    people = roster.select("examid", "studentid", "classesid", "studentname", "totalscore")
    scored = cells.select("examid", "studentid", "problemnumber", "studentscore", *carry).join(people, ["examid", "studentid"])
    return rated_cells(scored, papers, carry)


def rated_cells(scored: DataFrame, papers: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """:func:`problem_rates` of cells that have their student's class, name and total already."""
    return scored.join(papers, ["examid", "problemnumber"]).select(
        "examid", "classesid", "studentid", "studentname", "totalscore",
        "problemnumber", "problemid", "problemscore", "studentscore",
        ratio(F.col("studentscore"), F.col("problemscore")).alias("problemrate"), *carry,
    )


def exam_total_quantiles(roster: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of roster totals per exam.

    ``percentile_approx`` is a mergeable sketch, so even an exam holding a
    large share of all students aggregates in parallel; with the default
    accuracy the rank error is at most n / accuracy. Values are actual totals.
    """
    qs = F.percentile_approx("totalscore", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    return roster.groupBy("examid").agg(
        F.count(F.lit(1)).alias("students"), qs.alias("_q")
    ).select(
        "examid", "students",
        *[F.col("_q")[i].alias(n) for i, n in enumerate(["q10", "q25", "q50", "q75", "q90"])],
    )
