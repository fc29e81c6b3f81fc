"""What students know over the syllabus tree and over time, and what to study in the hours they have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examlens.functions.numeric import ratio, snap
from examlens.session import materialized


def subtrees(syllabus_points: DataFrame) -> DataFrame:
    """(syllabusid, pointid, above): every point with itself and all points above it, however far and even in a loop.

    A parent that the syllabus doesn't have ends the path. Each pass doubles
    the steps covered, over the syllabus catalog alone.
    """
    points = syllabus_points.select("syllabusid", "pointid").distinct()
    parents = syllabus_points.select("syllabusid", "pointid", F.col("parentid").alias("above")).join(
        points.withColumnRenamed("pointid", "above"), ["syllabusid", "above"], "left_semi")
    reach = materialized(points.withColumn("above", F.col("pointid")).unionByName(parents).distinct(), "subtrees")
    size = reach.count()
    while True:
        onward = reach.select("syllabusid", F.col("pointid").alias("above"), F.col("above").alias("top"))
        reach = materialized(reach.join(onward, ["syllabusid", "above"]).select("syllabusid", "pointid", F.col("top").alias("above")).distinct(), "subtrees")
        before, size = size, reach.count()
        if size == before:
            return reach


def subtree_mastery(mastery: DataFrame, values: DataFrame, exams: DataFrame, syllabus_points: DataFrame) -> DataFrame:
    """Each student's marks on every point with all points below it, beside what those are worth on the paper.

    Points the student left out count in the worth. A point counts once,
    whatever the shape of the tree.
    """
    above = exams.select("examid", "syllabusid").join(subtrees(syllabus_points), "syllabusid")
    worth = values.select("examid", "pointid", "pointscore").join(above, ["examid", "pointid"]).groupBy("examid", "above").agg(F.sum("pointscore").alias("pointscore"))
    scored = mastery.select("examid", "classesid", "studentid", "pointid", "studentpointscore").join(above, ["examid", "pointid"]).groupBy(
        "examid", "classesid", "studentid", "syllabusid", "above").agg(F.sum("studentpointscore").alias("studentpointscore"))
    names = syllabus_points.groupBy("syllabusid", F.col("pointid").alias("above")).agg(F.max("pointname").alias("pointname"))
    return scored.join(worth, ["examid", "above"]).join(names, ["syllabusid", "above"]).select(
        "examid", "classesid", "studentid", F.col("above").alias("pointid"), "pointname", "studentpointscore", "pointscore",
        ratio(F.col("studentpointscore"), F.col("pointscore")).alias("pointrate"))


def knowledge_tracing(mastery: DataFrame, exam: DataFrame, start: float = 0.5, learning: float = 0.1, guess: float = 0.2,
                      slip: float = 0.1, known_above: float = 0.7) -> DataFrame:
    """The chance that a student knows a point by now, from its rates exam by exam.

    A rate above ``known_above`` shows the point as known. One who knows it
    fails to show so with chance ``slip``, one who doesn't seems to with chance
    ``guess``; between exams a point is learnt with chance ``learning``. A
    student's exams are folded in date order, ties by id; they are few.
    """
    dated = exam.select(F.col("id").alias("examid"), "syllabusid", "examdate")
    shown = mastery.where("pointrate is not null").join(dated, "examid").groupBy("studentid", "syllabusid", "pointid").agg(
        F.sort_array(F.collect_list(F.struct("examdate", "examid", (snap(F.col("pointrate")) > known_above).alias("shown")))).alias("seen"))

    def told(p: Column, seen: Column) -> Column:
        knows = F.when(seen["shown"], 1 - slip).otherwise(slip) * p
        return knows / (knows + F.when(seen["shown"], guess).otherwise(1 - guess) * (1 - p))

    last = F.element_at("seen", -1)
    # before an exam the student may have learnt the point, except before the first
    before = (start - learning) / (1 - learning)
    known = F.aggregate("seen", F.lit(before), lambda p, seen: told(p + learning * (1 - p), seen))
    return shown.select("studentid", "syllabusid", "pointid", F.size("seen").cast("long").alias("exams"), last["examid"].alias("lastexamid"), known.alias("known"))


def plan_within_hours(study_plan: DataFrame, hours: float = 4.0) -> DataFrame:
    """The points of each student's study plan that gain the most marks in ``hours``, and those marks and hours.

    A point is studied whole or not at all; points without known hours can't be
    chosen. Of choices that gain the same, the shortest is taken. Hours come in
    halves, so the best gain is kept for every number of half-hours up to the
    limit while the student's points, a few dozen at most, are gone through by rank.
    """
    slots = int(hours * 2)
    best = "struct<gain:double,points:array<string>>"
    item = F.struct("rank", "pointid", (F.col("t_value") * 2).cast("int").alias("halves"), F.col("differencescore").alias("marks"))
    plans = study_plan.groupBy("examid", "classesid", "studentid").agg(
        F.sort_array(F.collect_list(F.when(F.col("t_value").isNotNull() & F.col("differencescore").isNotNull(), item))).alias("items"))
    none = F.array(F.struct(F.lit(0.0).alias("gain"), F.array().cast("array<string>").alias("points")), *[F.lit(None).cast(best)] * slots).cast(f"array<{best}>")

    def add(kept: Column, x: Column) -> Column:
        def at(now: Column, i: Column) -> Column:
            less = F.when(i >= x["halves"], F.get(kept, i - x["halves"]))
            gain = less["gain"] + x["marks"]
            more = F.struct(gain.alias("gain"), F.concat(less["points"], F.array(x["pointid"])).alias("points"))
            return F.when(less.isNotNull() & (now.isNull() | (gain > now["gain"])), more).otherwise(now)
        return F.transform(kept, at).cast(f"array<{best}>")

    ranked = F.transform(F.aggregate("items", none, add), lambda x, i: F.when(x.isNotNull(), F.struct(snap(x["gain"]).alias("by"), (-i).alias("short"), x.alias("x"))))
    chosen = plans.select("examid", "classesid", "studentid", F.array_max(ranked).alias("best"))
    return chosen.select("examid", "classesid", "studentid", F.col("best.x.gain").alias("gain"), (-F.col("best.short") / 2).alias("hours"), F.col("best.x.points").alias("points"))
