"""How strict markers are, with the students and questions they happened to mark taken into account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlens.session import materialized


def _centred(value: Column) -> Column:
    """What is left of a value once each student's mean in the exam is taken off; a student's answers are as many as the paper's questions."""
    return value - F.avg(value).over(Window.partitionBy("examid", "studentid"))


def _by_effect(answers: DataFrame, value: Column) -> DataFrame:
    """(kind, id, cells, total): the sum of a value over every question's and every marker's answers."""
    effects = F.array(F.struct(F.lit("question").alias("kind"), F.col("problemid").alias("id")), F.struct(F.lit("marker").alias("kind"), F.col("markerid").alias("id")))
    return answers.select(value.alias("v"), effects.alias("effects")).select("v", F.inline("effects")).groupBy("kind", "id").agg(
        F.count("*").alias("cells"), F.sum("v").alias("total"))


def marker_effects(answers: DataFrame, ridge: float = 10.0, tolerance: float = 1e-5, max_steps: int = 500) -> DataFrame:
    """(markerid, effect): how much each marker adds to the rates they give.

    ``answers`` holds (examid, studentid, problemid, markerid, problemrate).
    A rate is the effect of the student in that exam, plus the question's, plus
    the marker's, plus a rest; the effects minimise the sum of squared rests and
    ``ridge`` times that of squared marker effects. Students are solved for
    exactly, by centring; questions and markers by conjugate gradients. Every step adds up
    the answers once, with the current effects joined on: nothing but their sums
    is shuffled, as the answers stay laid out by student.
    """
    answers = answers.repartition("examid", "studentid").persist()
    own = F.when(F.col("kind") == "marker", ridge).otherwise(0.0)
    scale = F.col("cells") + own
    start = _by_effect(answers.withColumn("v", _centred(F.col("problemrate"))), F.col("v"))
    state = materialized(start.select("kind", "id", "cells", F.lit(0.0).alias("x"), F.col("total").alias("r"), (F.col("total") / scale).alias("p")), "effects")
    first = left = state.agg(F.sum(F.col("r") * F.col("r") / scale)).first()[0] or 0.0
    for _ in range(max_steps):
        if left <= first * tolerance**2:
            break
        step = {k: state.where(F.col("kind") == k).select(F.col("id").alias(c), F.col("p").alias(k)) for k, c in (("question", "problemid"), ("marker", "markerid"))}
        told = answers.join(step["question"], "problemid").join(step["marker"], "markerid")
        sums = _by_effect(told.withColumn("v", _centred(F.col("question") + F.col("marker"))), F.col("v")).select("kind", "id", "total")
        moved = materialized(state.join(sums, ["kind", "id"]).withColumn("ap", F.col("total") + own * F.col("p")).drop("total"), "effects")
        length = left / moved.agg(F.sum(F.col("p") * F.col("ap"))).first()[0]
        moved = moved.withColumns({"x": F.col("x") + length * F.col("p"), "r": F.col("r") - length * F.col("ap")})
        before, left = left, moved.agg(F.sum(F.col("r") * F.col("r") / scale)).first()[0]
        state = moved.withColumn("p", F.col("r") / scale + left / before * F.col("p")).drop("ap")
    answers.unpersist()
    return state.where("kind = 'marker'").select(F.col("id").alias("markerid"), F.col("x").alias("effect"))


def marker_severity(answers: DataFrame, ridge: float = 10.0) -> DataFrame:
    """(markerid, cells, meanrate, fairrate): the mean rate each marker gave, and the one an average marker would have given.

    Answers without a rate or a marker don't count. A strict marker's
    ``meanrate`` lies below ``fairrate``.
    """
    usable = materialized(answers.where("problemrate is not null and markerid is not null").select("examid", "studentid", "problemid", "markerid", "problemrate"), "marked-answers")
    given = usable.groupBy("markerid").agg(F.count("*").alias("cells"), F.avg("problemrate").alias("meanrate"))
    return given.join(marker_effects(usable, ridge), "markerid").select("markerid", "cells", "meanrate", (F.col("meanrate") - F.col("effect")).alias("fairrate"))
