"""Question difficulty per class and each student's marks on easy and hard questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions.numeric import ratio, round_half_up, snap


def problem_difficulty(rates: DataFrame, easy_above: float = 0.7) -> DataFrame:
    """Per class and question: rounded mean rate and an easy tag.

    ``problemtag`` is 1 when the unrounded (snapped) mean exceeds
    ``easy_above``, so exactly 0.7 is not easy; a NULL mean is tagged 0.
    """
    stats = rates.groupBy(
        "examid", "classesid", "problemid", "problemnumber", "problemscore"
    ).agg(F.avg("problemrate").alias("_m"))
    m = F.col("_m")
    return stats.select(
        "examid", "classesid", "problemid", "problemnumber", "problemscore",
        round_half_up(m, 2).alias("studentscorerate_avg"),
        F.when(snap(m) > F.lit(easy_above), 1).otherwise(0).alias("problemtag"),
    )


def difficulty_profile(rates: DataFrame, difficulty: DataFrame) -> DataFrame:
    """Each student's marks on easy and hard questions beside the class's expectation.

    Per class and tag, v = problemscore x rounded mean rate per question;
    ``studentscore_avg`` is the sum of v and ``studentscore_std`` its
    population deviation across the tag's questions (not across students).
    """
    v = F.col("problemscore") * F.col("studentscorerate_avg")
    expected = difficulty.groupBy("examid", "classesid", "problemtag").agg(
        F.sum(v).alias("studentscore_avg"), F.stddev_pop(v).alias("studentscore_std")
    )
    tags = difficulty.select("examid", "classesid", "problemid", "problemtag")
    earned = (
        rates.select("examid", "classesid", "studentid", "problemid", "studentscore")
        .join(tags, ["examid", "classesid", "problemid"])
        .groupBy("examid", "classesid", "studentid", "problemtag")
        .agg(F.sum("studentscore").alias("studentscore"))
    )
    return earned.join(expected, ["examid", "classesid", "problemtag"]).select(
        "examid", "classesid", "studentid", "problemtag", "studentscore",
        "studentscore_avg", "studentscore_std",
    )


def performance_labels(roster: DataFrame, profile: DataFrame, shortfall: float = 0.2) -> DataFrame:
    """Label students from their marks on easy and hard questions against the class.

    For each tag the shortfall is (class expectation - student's marks) /
    class expectation, the expectation being ``studentscore_avg`` of
    :func:`difficulty_profile` (a tag the student left blank counts 0 marks).
    A student short by more than ``shortfall`` on *easy* questions, which most
    of the class gets right, is 'underperforming'; otherwise one short by more
    than ``shortfall`` on *hard* questions is 'limited_ability'; everyone else
    is 'on_track'. Columns: examid, classesid, studentid, easy_score,
    easy_expected, hard_score, hard_expected, label.
    """
    expected = profile.groupBy("examid", "classesid").pivot("problemtag", [1, 0]).agg(
        F.max("studentscore_avg")
    ).select("examid", "classesid", F.col("1").alias("easy_expected"), F.col("0").alias("hard_expected"))
    earned = profile.groupBy("examid", "studentid").pivot("problemtag", [1, 0]).agg(
        F.sum("studentscore")
    ).select("examid", "studentid", F.col("1").alias("easy_score"), F.col("0").alias("hard_score"))
    j = (
        roster.select("examid", "classesid", "studentid")
        .join(earned, ["examid", "studentid"], "left")
        .join(expected, ["examid", "classesid"], "left")
        .fillna(0.0, ["easy_score", "hard_score"])
    )

    def short(score: str, exp: str):
        return ratio(F.col(exp) - F.col(score), F.col(exp)) > F.lit(shortfall)

    label = (
        F.when(short("easy_score", "easy_expected"), "underperforming")
        .when(short("hard_score", "hard_expected"), "limited_ability")
        .otherwise("on_track")
    )
    return j.select(
        "examid", "classesid", "studentid", "easy_score", "easy_expected", "hard_score", "hard_expected",
        label.alias("label"),
    )
