"""Comparisons across exams and students: totals on one scale, and points that are weak together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.numeric import snap


def exam_equating(roster: DataFrame, exam: DataFrame, min_students: int = 30) -> DataFrame:
    """For every two exams on one syllabus, the total in the other exam that stands where a total stands in this one.

    Only students who sat both count, and only if they are at least
    ``min_students``. They are counted per distinct total straight after the
    join, so what is ranked is as short as a list of totals, however many
    students two exams share.
    """
    syllabi = exam.select(F.col("id").alias("examid"), "syllabusid")
    totals = roster.select("examid", "studentid", snap(F.col("totalscore")).cast("double").alias("totalscore")).join(syllabi, "examid")
    other = totals.select("syllabusid", "studentid", F.col("examid").alias("otherexamid"))
    counts = totals.join(other, ["syllabusid", "studentid"]).where("examid <> otherexamid").groupBy("examid", "otherexamid", "totalscore").agg(F.count("*").alias("n"))
    pair = Window.partitionBy("examid", "otherexamid")
    upto = pair.orderBy("totalscore").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.select("examid", "otherexamid", "totalscore", F.sum("n").over(upto).alias("place"), F.sum("n").over(pair).alias("students")).where(F.col("students") >= min_students)
    scale = placed.groupBy(F.col("examid").alias("otherexamid"), F.col("otherexamid").alias("examid")).agg(
        F.sort_array(F.collect_list(F.struct("place", "totalscore"))).alias("scale"))
    equal = F.element_at(F.filter("scale", lambda s: s["place"] >= F.col("place")), 1)["totalscore"]
    return placed.join(scale, ["examid", "otherexamid"]).select("examid", "otherexamid", "totalscore", "students", equal.alias("equivalent"))


def point_prerequisites(mastery: DataFrame, weak_points: DataFrame, exam: DataFrame) -> DataFrame:
    """How often students weak in one point are weak in another, beside how often all students are.

    For every two points, only students tested on both count, each once however
    many exams they sat. Students tested on the same points are counted before
    the points are paired, and otherwise only a student's weak points are.
    """
    syllabi = exam.select(F.col("id").alias("examid"), "syllabusid")
    weak = weak_points.select("examid", "studentid", "pointid").distinct().withColumn("weak", F.lit(True))
    seen = mastery.select("examid", "studentid", "pointid").join(weak, ["examid", "studentid", "pointid"], "left").join(syllabi, "examid")
    points = seen.groupBy("syllabusid", "studentid", "pointid").agg(F.max(F.coalesce("weak", F.lit(False))).alias("weak"))
    students = points.groupBy("syllabusid", "studentid").agg(
        F.sort_array(F.collect_list("pointid")).alias("tested"), F.sort_array(F.collect_list(F.when(F.col("weak"), F.col("pointid")))).alias("weak"))
    alike = students.groupBy("syllabusid", "tested").agg(F.count("*").alias("n"))
    both = alike.select("syllabusid", "n", "tested", F.explode("tested").alias("pointid")).select("syllabusid", "n", "pointid", F.explode("tested").alias("otherpointid"))
    tested = both.where("pointid <> otherpointid").groupBy("syllabusid", "pointid", "otherpointid").agg(F.sum("n").alias("students"))
    alike = students.where(F.size("weak") > 0).groupBy("syllabusid", "tested", "weak").agg(F.count("*").alias("n"))
    paired = alike.select("syllabusid", "n", "tested", "weak", F.explode("weak").alias("pointid")).select(
        "syllabusid", "n", "weak", "pointid", F.explode("tested").alias("otherpointid")).where("pointid <> otherpointid")
    failed = paired.groupBy("syllabusid", "pointid", "otherpointid").agg(
        F.sum("n").alias("weakstudents"), F.sum(F.when(F.array_contains("weak", F.col("otherpointid")), F.col("n")).otherwise(0)).alias("bothweak"))
    usual = failed.select("syllabusid", F.col("pointid").alias("otherpointid"), F.col("otherpointid").alias("pointid"), F.col("weakstudents").alias("otherweak"))
    keys = ["syllabusid", "pointid", "otherpointid"]
    return failed.join(tested, keys).join(usual, keys, "left").select(
        *keys, "students", "weakstudents", "bothweak", (F.col("bothweak") / F.col("weakstudents")).alias("share"),
        (F.coalesce("otherweak", F.lit(0)) / F.col("students")).alias("usualshare"))
