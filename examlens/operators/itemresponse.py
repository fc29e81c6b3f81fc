"""Difficulty and sharpness of questions, whoever sat them: a two-parameter response model over all exams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.session import materialized

STUDENT = ["syllabusid", "studentid"]
QUESTION = ["syllabusid", "problemid"]


def item_response(answers: DataFrame, tolerance: float = 5e-4, max_rounds: int = 100) -> DataFrame:
    """(syllabusid, problemid, answers, averagerate, sharpness) of every question with an answer.

    ``answers`` holds (syllabusid, studentid, problemid, rate from 0 to 1). The
    expected rate is 1 / (1 + exp(-sharpness * (ability - difficulty))).
    Abilities, difficulties and log sharpnesses are the most likely ones, with
    weights that keep them near 0. In every round each student takes a Newton
    step given the questions, then each question given the students. Shifting
    or stretching the scale of a whole syllabus changes no expected rate, so
    the best shift and stretch are then taken outright; what is left settles in
    few rounds. Only sums per student and question leave the tasks.
    """
    answers = materialized(answers, "answers")
    students = materialized(answers.groupBy(*STUDENT).agg(F.lit(0.0).alias("t")), "abilities")
    start = answers.groupBy(*QUESTION).agg(F.count("*").alias("answers"), F.avg("rate").alias("mean"))
    easy = F.least(F.greatest("mean", F.lit(0.02)), F.lit(0.98))
    questions = materialized(start.select(*QUESTION, "answers", (-F.log(easy / (1 - easy))).alias("d"), F.lit(0.0).alias("l")), "questions")
    a, gap = F.exp("l"), F.col("t") - F.col("d")
    for _ in range(max_rounds):
        expected = lambda: answers.join(students, STUDENT).join(questions, QUESTION).withColumn("a", a).withColumn(
            "p", 1 / (1 + F.exp(-F.col("a") * gap))).withColumn("w", F.col("p") * (1 - F.col("p")))
        slope = F.col("a") * (F.col("p") - F.col("rate"))
        step = expected().groupBy(*STUDENT, "t").agg(F.sum(slope).alias("g"), F.sum(F.col("a") * F.col("a") * F.col("w")).alias("h"))
        students = materialized(step.select(*STUDENT, (F.col("t") - (F.col("g") + F.col("t")) / (F.col("h") + 1)).alias("t")), "abilities")

        lean = F.col("a") * gap
        sums = expected().groupBy(*QUESTION, "answers", "d", "l").agg(
            F.sum(-slope).alias("gd"), F.sum((F.col("p") - F.col("rate")) * lean).alias("gl"), F.sum(F.col("a") * F.col("a") * F.col("w")).alias("dd"),
            F.sum(lean * lean * F.col("w")).alias("ll"), F.sum(-F.col("a") * lean * F.col("w")).alias("dl"))
        gd, gl, dd, ll, dl = F.col("gd") + F.col("d"), F.col("gl") + 10 * F.col("l"), F.col("dd") + 1, F.col("ll") + 10, F.col("dl")
        whole = dd * ll - dl * dl
        within = lambda c: F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0))  # no step beyond 1, so that a poor start can't overshoot
        moved = materialized(sums.select(
            *QUESTION, "answers", F.col("d").alias("was_d"), F.col("l").alias("was_l"),
            (F.col("d") - within((ll * gd - dl * gl) / whole)).alias("d"), (F.col("l") - within((dd * gl - dl * gd) / whole)).alias("l")), "questions")

        both = students.select("syllabusid", F.col("t").alias("x"), F.lit(None).cast("double").alias("l")).unionByName(moved.select("syllabusid", F.col("d").alias("x"), "l"))
        scale = both.groupBy("syllabusid").agg(F.avg("x").alias("shift"), (F.count("x") * F.var_pop("x")).alias("spread"), F.sum("l").alias("sum_l"), F.count("l").alias("n"))
        # the log stretch u that solves exp(2u) * spread + 10 * (n * u - sum_l) = 0, by Newton steps from 0
        grown = lambda u: F.exp(2 * u) * F.col("spread")
        stretch = F.aggregate(F.sequence(F.lit(1), F.lit(8)), F.lit(0.0), lambda u, _: u - (
            grown(u) + 10 * (F.col("n") * u - F.col("sum_l"))) / (2 * grown(u) + 10 * F.col("n")))
        scale = scale.select("syllabusid", "shift", stretch.alias("stretch"))
        students = materialized(students.join(scale, "syllabusid").select(*STUDENT, ((F.col("t") - F.col("shift")) * F.exp("stretch")).alias("t")), "abilities")
        questions = materialized(moved.join(scale, "syllabusid").select(
            *QUESTION, "answers", "was_d", "was_l", ((F.col("d") - F.col("shift")) * F.exp("stretch")).alias("d"), (F.col("l") - F.col("stretch")).alias("l")), "questions")
        change = questions.agg(F.max(F.greatest(F.abs(F.col("d") - F.col("was_d")), F.abs(F.col("l") - F.col("was_l"))))).first()[0]
        questions = questions.drop("was_d", "was_l")
        if change is None or change < tolerance:
            break
    return questions.select(*QUESTION, "answers", (1 / (1 + F.exp(a * F.col("d")))).alias("averagerate"), a.alias("sharpness"))
