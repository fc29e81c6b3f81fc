"""Study recommendations: hours, marks at stake and a per-student ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.numeric import ratio, snap, study_hours


def _ranked(df: DataFrame, tag: str) -> DataFrame:
    """Rank by priority, equal ones by ``tag``; priorities equal to nine decimals are equal.

    A student has one class. Naming it lets rows that are dealt out by class stay where they are.
    """
    order = Window.partitionBy("examid", "classesid", "studentid").orderBy(
        snap(F.col("priority")).desc_nulls_last(), F.col(tag).asc()
    )
    return df.withColumn("rank", F.row_number().over(order))


def study_plan(weak_points: DataFrame, catalog: DataFrame, point_values: DataFrame) -> DataFrame:
    """Weak points with study hours, marks at stake and priority.

    ``t_value`` is the hours to close the gap (see
    :func:`examlens.functions.numeric.study_hours`) on the unrounded rates;
    ``differencescore`` = difference x the point's marks;
    ``priority`` = differencescore x frequency weight / hours. ``rank``
    orders each student's points by priority (ties by pointid). The window
    runs per student, whose rows are at most the paper's tested points.
    Carries ``pointscore`` and ``topid`` for the forecast ceiling.
    """
    info = catalog.select("examid", "pointid", "classhour", "frequency", "topid")
    values = point_values.select("examid", "pointid", "pointscore")
    s, b = F.col("studentpointrate"), F.col("scoreintervalpointrate")
    plan = weak_points.join(info, ["examid", "pointid"]).join(values, ["examid", "pointid"]).select(
        *weak_points.columns,
        study_hours(s, b, F.col("classhour")).alias("t_value"),
        (F.col("difference") * F.col("pointscore")).alias("differencescore"),
        "frequency", "pointscore", "topid",
    ).withColumn(
        "priority", ratio(F.col("differencescore") * F.col("frequency"), F.col("t_value"))
    )
    return _ranked(plan, "pointid")


def type_priorities(weak_types: DataFrame, catalog: DataFrame, type_values: DataFrame) -> DataFrame:
    """Weak question types ranked by marks at stake x frequency weight (no hours)."""
    info = catalog.select("examid", "questiontypeid", "frequency")
    values = type_values.select("examid", "questiontypeid", "questiontypescore")
    plan = weak_types.join(info, ["examid", "questiontypeid"]).join(values, ["examid", "questiontypeid"]).select(
        *weak_types.columns,
        (F.col("difference") * F.col("questiontypescore")).alias("differencescore"),
        "frequency",
    ).withColumn("priority", F.col("differencescore") * F.col("frequency"))
    return _ranked(plan, "questiontypeid")


def practice_papers(study_plan: DataFrame, sat: DataFrame, weights: DataFrame, exam: DataFrame, size: int = 10) -> DataFrame:
    """For each student with a study plan, the ``size`` questions from papers they haven't sat that train it best.

    ``sat`` holds (examid, studentid); ``weights`` each question's share for
    each of its points. A question's ``benefit`` is the marks at stake in the
    plan's points, each times the question's share for it; ties go to the
    newest paper, then by question id. Questions with the same shares are worth
    the same to anyone, so only the newest of each such kind are looked at: as many
    as a paper takes, and as many more as any one student has already sat.
    What a student is matched with therefore doesn't grow with the number of exams.
    """
    dated = exam.select(F.col("id").alias("sourceexamid"), "syllabusid", "examdate")
    shares = F.sort_array(F.collect_list(F.struct("pointid", "proportion")))
    questions = weights.withColumnRenamed("examid", "sourceexamid").groupBy("sourceexamid", "problemid").agg(shares.alias("shares")).join(dated, "sourceexamid")
    asked = questions.groupBy(F.col("sourceexamid").alias("examid")).agg(F.count("*").alias("n"))
    known = sat.join(asked, "examid").groupBy("studentid").agg(F.sum("n").alias("n")).agg(F.coalesce(F.max("n"), F.lit(0))).scalar()
    newest = Window.partitionBy("syllabusid", "shares").orderBy(F.desc("examdate"), "problemid")
    offered = questions.withColumn("nth", F.row_number().over(newest)).where(F.col("nth") <= known + size).drop("nth").select("*", F.inline("shares")).drop("shares")

    syllabi = exam.select(F.col("id").alias("examid"), "syllabusid")
    needs = study_plan.select("examid", "classesid", "studentid", "pointid", "differencescore").join(syllabi, "examid")
    done = sat.select(F.col("examid").alias("sourceexamid"), "studentid")
    worth = needs.join(offered, ["syllabusid", "pointid"]).join(done, ["sourceexamid", "studentid"], "left_anti").groupBy(
        "examid", "classesid", "studentid", "problemid", "sourceexamid", "examdate").agg(F.sum(F.col("differencescore") * F.col("proportion")).alias("benefit"))
    best = Window.partitionBy("examid", "studentid").orderBy(snap(F.col("benefit")).desc(), F.desc("examdate"), "problemid")
    return worth.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).select(
        "examid", "classesid", "studentid", "rank", "problemid", "sourceexamid", "benefit")
