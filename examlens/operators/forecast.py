"""Entrance-exam forecasts from topic rates and syllabus weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions.numeric import ratio


def syllabus_blueprint(context: DataFrame, syllabus_top_point: DataFrame) -> DataFrame:
    """Entrance-exam topic weights of each scored exam's syllabus (names as stored)."""
    topics = syllabus_top_point.dropDuplicates(["syllabusid", "toppointname"])
    return context.join(topics, "syllabusid").select(
        "examid", "syllabusid", F.col("toppointname").alias("pointname"), "syllabusrate", "examtotalscore"
    )


def forecast_score(roster: DataFrame, blueprint: DataFrame, top_mastery: DataFrame,
                   missing_rate: float = 1.0) -> DataFrame:
    """Per roster student: sum over blueprint topics of r x syllabusrate x examtotalscore.

    r is the student's rate on the top topic whose name equals the blueprint
    topic exactly; ``missing_rate`` (full marks by default) when none matches
    or the rate is NULL. Several matching topics each count. The student x
    topic grid is an equi-join on examid against the per-exam blueprint.
    """
    grid = roster.select("examid", "classesid", "studentid").join(
        blueprint.select("examid", "pointname", "syllabusrate", "examtotalscore"), "examid"
    )
    rates = top_mastery.select("examid", "studentid", "pointname", "pointrate")
    r = F.coalesce(F.col("pointrate"), F.lit(missing_rate))
    return (
        grid.join(rates, ["examid", "studentid", "pointname"], "left")
        .groupBy("examid", "classesid", "studentid")
        .agg(F.sum(r * F.col("syllabusrate") * F.col("examtotalscore")).alias("gaokao_score"))
    )


def forecast_ceiling(weak: DataFrame, point_values: DataFrame, top_values: DataFrame, blueprint: DataFrame,
                     forecast: DataFrame, multiplicity: DataFrame | None = None, power: int = 3) -> DataFrame:
    """Per student and top topic with weak leaves: forecast if those gaps were closed.

    u = (sum of difference x leaf marks over the student's weak leaves in
    the topic) / the topic's marks; the ceiling adds u x syllabusrate x
    examtotalscore from the blueprint topic of the same name. With
    ``multiplicity`` each leaf term is weighted k^power (legacy values).
    """
    leaves = point_values.select("examid", "pointid", F.col("pointscore").alias("_leafscore"), "topid")
    j = weak.select("examid", "classesid", "studentid", "pointid", "difference").join(
        leaves, ["examid", "pointid"]
    ).where(F.col("topid").isNotNull())
    weight = F.lit(1)
    if multiplicity is not None:
        j = j.join(multiplicity, ["examid", "pointid"], "left")
        weight = F.pow(F.coalesce(F.col("k"), F.lit(1)), power)
    gaps = j.groupBy("examid", "classesid", "studentid", "topid").agg(
        F.sum(weight * F.col("difference") * F.col("_leafscore")).alias("_gap")
    )
    tops = top_values.select("examid", F.col("pointid").alias("topid"), "pointname", F.col("pointscore").alias("_topscore"))
    topics = blueprint.select("examid", "pointname", "syllabusrate", "examtotalscore")
    base = forecast.select("examid", "studentid", "gaokao_score")
    u = ratio(F.col("_gap"), F.col("_topscore"))
    return (
        gaps.join(tops, ["examid", "topid"])
        .join(topics, ["examid", "pointname"])
        .join(base, ["examid", "studentid"])
        .select(
            "examid", "classesid", "studentid", "topid",
            (F.col("gaokao_score") + u * F.col("syllabusrate") * F.col("examtotalscore")).alias("gaokao_promote_score"),
        )
    )


def forecast_ceiling_per_student(ceiling: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per student: forecast plus the sum of all topic uplifts."""
    base = forecast.select("examid", "studentid", "gaokao_score")
    return (
        ceiling.join(base, ["examid", "studentid"])
        .groupBy("examid", "classesid", "studentid", "gaokao_score")
        .agg(F.sum(F.col("gaokao_promote_score") - F.col("gaokao_score")).alias("_uplift"))
        .select(
            "examid", "classesid", "studentid", "gaokao_score",
            (F.col("gaokao_score") + F.col("_uplift")).alias("gaokao_promote_score"),
        )
    )
