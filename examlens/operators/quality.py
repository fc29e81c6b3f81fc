"""Quality of exam papers: set-up faults that would lose or invent marks, and how well questions separate students."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions.numeric import round_half_up


def exam_setup_issues(exam: DataFrame, exam_question: DataFrame, exam_question_point: DataFrame,
                      exam_questiontype: DataFrame, syllabus_points: DataFrame, syllabus_top_point: DataFrame,
                      questiontype_analysis: DataFrame) -> DataFrame:
    """(examid, issue, item) of every fault in an exam's paper, links and syllabus names.

    * ``paper_total``: the exam's total is missing or isn't the sum of its questions' marks;
    * ``zero_marks``, ``no_point``, ``no_type``: a question without marks or links;
    * ``unknown_point``, ``unknown_type``: a link to an id that the catalog lacks
      (for points, the exam's syllabus);
    * ``unmatched_topic``: an entrance-exam topic that no point of the syllabus is named after.
    """
    exams = exam.select(F.col("id").alias("examid"), "examtotalscore", "syllabusid")
    questions = exam_question.select("examid", F.col("id").alias("examquestionid"), "score").join(
        exams.select("examid", "syllabusid"), "examid")

    def found(rows: DataFrame, issue: str, item: str) -> DataFrame:
        return rows.select("examid", F.lit(issue).alias("issue"), F.col(item).alias("item"))

    exact = lambda marks: F.round(marks.cast("decimal(38,12)"), 9)
    marks = questions.groupBy("examid").agg(F.sum(F.col("score").cast("decimal(28,12)")).alias("_marks"))
    off = exams.join(marks, "examid", "left").where(
        ~exact(F.col("examtotalscore")).eqNullSafe(exact(F.coalesce("_marks", F.lit(0)))))
    points = questions.join(exam_question_point, "examquestionid")
    types = questions.join(exam_questiontype, "examquestionid")
    topics = exams.join(syllabus_top_point.select("syllabusid", F.col("toppointname").alias("pointname")), "syllabusid")
    issues = [
        found(off, "paper_total", "examid"),
        found(questions.where("score = 0"), "zero_marks", "examquestionid"),
        found(questions.join(exam_question_point, "examquestionid", "left_anti"), "no_point", "examquestionid"),
        found(questions.join(exam_questiontype, "examquestionid", "left_anti"), "no_type", "examquestionid"),
        found(points.join(syllabus_points, ["syllabusid", "pointid"], "left_anti"), "unknown_point", "pointid"),
        found(types.join(questiontype_analysis.select(F.col("id").alias("questiontypeid")), "questiontypeid", "left_anti"),
              "unknown_type", "questiontypeid"),
        found(topics.join(syllabus_points, ["syllabusid", "pointname"], "left_anti"), "unmatched_topic", "pointname"),
    ]
    return functools.reduce(DataFrame.union, issues).distinct()


def question_discrimination(rates: DataFrame, roster: DataFrame) -> DataFrame:
    """Per question, the correlation of its marks with each student's marks on everything else.

    All students of the exam count, with 0 marks where they left the question
    blank. They enter through the exam's mean and spread, so no row is made for
    a blank answer. Spreads are summed around the mean, whatever the size of
    the marks; one below a ten-trillionth of the spreads it is taken from is
    rounding, and such a question, answered alike by all, has no correlation
    (null).
    """
    exams = roster.groupBy("examid").agg(
        F.count("*").alias("students"), F.avg("totalscore").alias("mean"), (F.count("*") * F.var_pop("totalscore")).alias("tt"))
    answers = rates.groupBy("examid", "problemid", "problemnumber").agg(
        F.count("*").alias("n"), F.avg("studentscore").alias("x"), F.avg("totalscore").alias("t"),
        F.var_pop("studentscore").alias("vx"), F.covar_pop("studentscore", "totalscore").alias("vxt"))
    n, x = F.col("n"), F.col("x")
    xx = n * F.col("vx") + n * (F.col("students") - n) / F.col("students") * x * x
    xt = n * F.col("vxt") + n * x * (F.col("t") - F.col("mean"))
    sums = answers.join(exams, "examid").withColumns({"xx": xx, "xt": xt})
    rest = F.col("tt") - 2 * F.col("xt") + F.col("xx")
    varies = (F.col("xx") > 1e-13 * n * x * x) & (rest > 1e-13 * (F.col("tt") + F.col("xx")))
    r = F.when(varies, (F.col("xt") - F.col("xx")) / F.sqrt("xx") / F.sqrt(rest))
    return sums.select("examid", "problemid", "problemnumber", "students", round_half_up(r, 6).alias("discrimination"))
