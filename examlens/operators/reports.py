"""Publishable report tables.

Every report row starts with a 32-hex-character ``id`` hashed from the report
name and the row's key, so ids are distinct within a report and identical on
every rerun over the same input (retries and partition overwrites never mint
new ids). Percentages use :mod:`examlens.functions.numeric`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.numeric import percent_int, ratio, round_half_up, row_id

REPORTS = (
    "report_study_plan",
    "report_type_recommendations",
    "report_student_summary",
    "report_tested_topics",
    "report_class_spread",
    "report_exam_question_rates",
    "report_class_question_rates",
    "report_exam_topic_rates",
    "report_student_question_rates",
    "report_student_point_rates",
    "report_student_type_rates",
    "report_knowledge_map",
)


def report_study_plan(plan: DataFrame) -> DataFrame:
    s, b = F.col("studentpointrate"), F.col("scoreintervalpointrate")
    return plan.select(
        row_id("report_study_plan", "examid", "studentid", "pointid").alias("id"),
        "examid", "studentid", "pointid",
        percent_int(b - s).alias("gap_pct"),
        "t_value",
        percent_int(s).alias("studentpointrate_pct"),
        percent_int(b).alias("scoreintervalpointrate_pct"),
        F.lit(1).alias("status"),
    )


def _as_of_text(as_of: dt.datetime | Column | None) -> Column:
    if as_of is None:
        ts = F.current_timestamp()
    elif isinstance(as_of, Column):
        ts = as_of
    else:
        ts = F.lit(as_of).cast("timestamp")
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def report_type_recommendations(priorities: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Type recommendations; ``createtime`` is ``as_of`` (default: the query's start)."""
    return priorities.select(
        row_id("report_type_recommendations", "examid", "studentid", "questiontypeid").alias("id"),
        "examid", "studentid", "questiontypeid",
        percent_int(F.col("studentquestiontyperate")).alias("studentquestiontyperate_pct"),
        _as_of_text(as_of).alias("createtime"),
    )


def report_student_summary(roster: DataFrame) -> DataFrame:
    return roster.select(
        row_id("report_student_summary", "examid", "studentid").alias("id"),
        "studentid", "examid", "totalscore", "classrank",
        F.col("classrank").alias("classrank_2"),
    )


def report_tested_topics(classes: DataFrame, point_values: DataFrame) -> DataFrame:
    """Distinct (exam, school, top topic) over schools sitting the exam and tested topics."""
    schools = classes.where(F.col("schoolid").isNotNull()).select("examid", "schoolid").distinct()
    topics = point_values.where(F.col("topid").isNotNull()).select("examid", "topid").distinct()
    return schools.join(topics, "examid").select(
        row_id("report_tested_topics", "examid", "schoolid", "topid").alias("id"),
        "examid", "schoolid", "topid",
    )


def report_class_spread(roster: DataFrame) -> DataFrame:
    """Population deviation of totals per class, with a school of the class."""
    return roster.groupBy("examid", "classesid").agg(
        F.stddev_pop("totalscore").alias("std"), F.max("schoolid").alias("schoolid")
    ).select(
        row_id("report_class_spread", "examid", "classesid").alias("id"),
        "examid", "schoolid", "classesid", "std",
    )


def report_exam_question_rates(rates: DataFrame) -> DataFrame:
    """Mean rate per question with the exam's classes pooled, rounded, as a percentage."""
    stats = rates.groupBy("examid", "problemid").agg(F.avg("problemrate").alias("_m"))
    return stats.select(
        row_id("report_exam_question_rates", "examid", "problemid").alias("id"),
        "examid", "problemid",
        (F.round(F.col("_m").cast("decimal(38,9)"), 2) * 100).cast("double").alias("scorerate"),
    )


def report_class_question_rates(difficulty: DataFrame) -> DataFrame:
    return difficulty.select(
        row_id("report_class_question_rates", "examid", "classesid", "problemid").alias("id"),
        "examid", "classesid", "problemid",
        (F.col("studentscorerate_avg").cast("decimal(38,9)") * 100).cast("double").alias("studentscorerate_avg"),
    )


def report_exam_topic_rates(exam_topic_rates: DataFrame) -> DataFrame:
    """``exam_topic_rates``: class_top_point_rates pooled per exam."""
    return exam_topic_rates.select(
        row_id("report_exam_topic_rates", "examid", "pointid").alias("id"),
        "examid", "pointid", percent_int(F.col("pointrate")).alias("pointrate_pct"),
    )


def report_student_question_rates(rates: DataFrame) -> DataFrame:
    return rates.select(
        row_id("report_student_question_rates", "examid", "studentid", "problemid").alias("id"),
        "examid", "studentid", "problemid", "studentscore",
        (F.col("problemrate") * 100).alias("scorerate"),
    )


def report_student_point_rates(mastery: DataFrame) -> DataFrame:
    return mastery.select(
        row_id("report_student_point_rates", "examid", "studentid", "pointid").alias("id"),
        "examid", "studentid", "pointid", (F.col("pointrate") * 100).alias("pointrate"),
    )


def report_student_type_rates(mastery: DataFrame) -> DataFrame:
    return mastery.select(
        row_id("report_student_type_rates", "examid", "studentid", "questiontypeid").alias("id"),
        "examid", "studentid", "questiontypeid",
        (F.col("questiontyperate") * 100).alias("questiontyperate"),
    )


def report_knowledge_map(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weak leaves with the student's rate and the leaf's parent and top points."""
    tree = catalog.select("examid", "pointid", "parentid", F.col("topid").alias("_top"))
    return plan.select("examid", "studentid", "pointid", "studentpointrate").join(
        tree, ["examid", "pointid"]
    ).select(
        row_id("report_knowledge_map", "examid", "studentid", "pointid").alias("id"),
        "examid", "studentid", "pointid",
        percent_int(F.col("studentpointrate")).alias("studentpointrate"),
        "parentid", F.col("_top").alias("topid"),
    )


def report_knowledge_map_parents(mastery: DataFrame, plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """Knowledge-map rows for the direct parents of each student's weak leaves.

    Per student and parent point with at least one weak leaf: the student's
    rate on the parent (marks earned over marks available across all the
    parent's tested leaves the student has a mastery row on), the number of
    weak leaves under it, and the parent's top point.
    """
    tree = catalog.select("examid", "pointid", "parentid", "topid").where(F.col("parentid").isNotNull())
    per_parent = (
        mastery.select("examid", "studentid", "pointid", "studentpointscore", "pointscore")
        .join(tree, ["examid", "pointid"])
        .groupBy("examid", "studentid", "parentid", "topid")
        .agg(F.sum("studentpointscore").alias("_earned"), F.sum("pointscore").alias("_worth"))
    )
    weak = (
        plan.select("examid", "studentid", "pointid")
        .join(tree, ["examid", "pointid"])
        .groupBy("examid", "studentid", "parentid")
        .agg(F.count(F.lit(1)).alias("weakleaves"))
    )
    return per_parent.join(weak, ["examid", "studentid", "parentid"]).select(
        row_id("report_knowledge_map_parents", "examid", "studentid", "parentid").alias("id"),
        "examid", "studentid", F.col("parentid").alias("pointid"),
        percent_int(ratio(F.col("_earned"), F.col("_worth"))).alias("studentpointrate"),
        F.col("weakleaves").cast("int").alias("weakleaves"),
        "topid",
    )


def report_school_scores(roster: DataFrame, exam_context: DataFrame) -> DataFrame:
    """School-level exam report: size, mean, spread and best total per school and exam."""
    per_school = roster.where(F.col("schoolid").isNotNull()).groupBy("examid", "schoolid").agg(
        F.countDistinct("classesid").alias("classes"),
        F.count(F.lit(1)).alias("students"),
        F.avg("totalscore").alias("avgscore"),
        F.stddev_pop("totalscore").alias("std"),
        F.max("totalscore").alias("maxscore"),
    )
    return per_school.join(exam_context.select("examid", "examtotalscore"), "examid", "left").select(
        row_id("report_school_scores", "examid", "schoolid").alias("id"),
        "examid", "schoolid", F.col("classes").cast("int").alias("classes"),
        F.col("students").cast("int").alias("students"),
        round_half_up(F.col("avgscore"), 2).alias("avgscore"),
        "std", "maxscore",
        percent_int(ratio(F.col("avgscore"), F.col("examtotalscore"))).alias("avgrate_pct"),
    )
