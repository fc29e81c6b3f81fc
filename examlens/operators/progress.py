"""Progress over time and over a class: trends, corrected results, weak points of a class, and report cards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.numeric import ratio, round_half_up, snap


def exam_trend(roster: DataFrame, exam: DataFrame) -> DataFrame:
    """Each student's change of total rate and class rank since the exam before on the same syllabus.

    A student's first exam on a syllabus gives no row. An exam without a known
    total keeps its place in the order but has no rate. ``rankchange`` is
    positive for a better place.
    """
    sat = roster.join(exam.select(F.col("id").alias("examid"), "examtotalscore", "syllabusid", "examdate"), "examid")
    before = Window.partitionBy("studentid", "syllabusid").orderBy("examdate", "examid")
    rate = ratio(F.col("totalscore"), F.col("examtotalscore"))
    steps = sat.withColumn("_rate", rate).select(
        "studentid", "syllabusid", "examid", F.lag("examid").over(before).alias("previousexamid"), "examdate",
        round_half_up(F.col("_rate"), 6).alias("totalrate"),
        round_half_up(F.col("_rate") - F.lag("_rate").over(before), 6).alias("ratechange"), "classrank",
        (F.lag("classrank").over(before) - F.col("classrank")).alias("rankchange"),
    )
    return steps.where(F.col("previousexamid").isNotNull())


def class_point_heatmap(roster: DataFrame, weak_points: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per class and tested point, the share of the class's students who are weak in it; 0 where nobody is."""
    keys = ["examid", "classesid"]
    classes = roster.groupBy(*keys).agg(F.count("*").alias("students"))
    students = roster.select("examid", "studentid", "classesid")
    weak = weak_points.select("examid", "studentid", "pointid").join(students, ["examid", "studentid"]).groupBy(
        *keys, "pointid").agg(F.count("*").alias("weakstudents"))
    shown = classes.join(catalog.select("examid", "pointid", "pointname"), "examid").join(weak, [*keys, "pointid"], "left")
    count = F.coalesce("weakstudents", F.lit(0).cast("long"))
    return shown.select(*keys, "pointid", "pointname", "students", count.alias("weakstudents"), (count / F.col("students")).alias("weakshare"))


def result_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Students of an earlier roster whose total or class rank has changed since, or who are gone from it."""
    old = before.select("examid", "studentid", "classesid", F.col("totalscore").alias("oldtotalscore"), F.col("classrank").alias("oldclassrank"))
    new = after.select("examid", "studentid", F.col("totalscore").alias("newtotalscore"), F.col("classrank").alias("newclassrank"))
    same = snap(F.col("oldtotalscore")).eqNullSafe(snap(F.col("newtotalscore"))) & F.col("oldclassrank").eqNullSafe(F.col("newclassrank"))
    return old.join(new, ["examid", "studentid"], "left").where(~same).select(
        "examid", "classesid", "studentid", "oldtotalscore", "oldclassrank", "newtotalscore", "newclassrank")


def _in_rank_order(plan: DataFrame, item: str, out: str, *more: Column) -> DataFrame:
    """Per student and exam, the plan's items as a list in rank order."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", item)))
    return plan.groupBy("examid", "studentid").agg(F.transform(ranked, lambda r: r[item]).alias(out), *more)


def student_report_card(roster: DataFrame, targets: DataFrame, forecast: DataFrame, ceiling: DataFrame,
                        plan: DataFrame, types: DataFrame) -> DataFrame:
    """One row per student and exam: standing, next target, forecasts, and what to study first.

    Students without advice have empty lists and no study hours; a forecast
    they lack is null.
    """
    keys = ["examid", "studentid"]
    card = roster.join(targets.select(*keys, "targetscore"), keys, "left")
    card = card.join(forecast.select(*keys, "gaokao_score"), keys, "left")
    card = card.join(ceiling.select(*keys, "gaokao_promote_score"), keys, "left")
    card = card.join(_in_rank_order(plan, "pointid", "studypoints", F.sum("t_value").alias("studyhours")), keys, "left")
    card = card.join(_in_rank_order(types, "questiontypeid", "studytypes"), keys, "left")
    none = F.array().cast("array<string>")
    return card.select(
        "examid", "classesid", "studentid", "studentname", "totalscore", "classrank", "targetscore", "gaokao_score",
        "gaokao_promote_score", F.coalesce("studypoints", none).alias("studypoints"),
        F.coalesce("studyhours", F.lit(0.0)).alias("studyhours"), F.coalesce("studytypes", none).alias("studytypes"))


def year_record(topics: DataFrame, exam: DataFrame) -> DataFrame:
    """Each student's marks on every topic of a syllabus, over all exams that tested it."""
    syllabi = exam.select(F.col("id").alias("examid"), "syllabusid")
    summed = topics.join(syllabi, "examid").groupBy("studentid", "classesid", "syllabusid", "pointid", "pointname").agg(
        F.count("*").alias("exams"), F.sum("studentpointscore").alias("studentpointscore"), F.sum("pointscore").alias("pointscore"))
    return summed.withColumn("pointrate", ratio(F.col("studentpointscore"), F.col("pointscore")))
