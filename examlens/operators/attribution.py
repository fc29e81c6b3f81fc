"""Attributing marks to knowledge points and question types.

A question links to one or more *tags* (leaf knowledge points, or question
types). Each link row carries an equal share of the question's marks, so a
tag linked twice to one question gets two shares. The point and type branches
are the same computation; every function takes the tag column name.

*Legacy* variants reproduce the values of the original warehouse scripts,
whose catalog joins fanned out: a tag linked by ``k`` link rows on a paper was
repeated ``k`` times downstream. Rather than duplicating rows, the legacy
variants apply the matching power of ``k`` as a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.functions.numeric import ratio, recode_frequency

# Tags listed together in one row: a student's marks on them travel, and are summed, side by side.
TAGS_A_ROW = 8


def tag_links(papers: DataFrame, links: DataFrame, tag: str) -> DataFrame:
    """Link-row count per (examid, problemid, tag) on the scored papers."""
    on_paper = links.join(
        papers.select("examid", F.col("problemid").alias("examquestionid")), "examquestionid"
    )
    return on_paper.groupBy("examid", F.col("examquestionid").alias("problemid"), tag).agg(
        F.count(F.lit(1)).alias("links")
    )


def tag_weights(pair_links: DataFrame, tag: str) -> DataFrame:
    """Share of each question's marks per linked tag: links of the pair / links of the question.

    Links to tags that are unknown or outside the syllabus still count in the
    denominator, so their share is lost later. Shares of a question sum to 1.
    The window runs per question, whose rows are a handful of tags.
    """
    per_question = Window.partitionBy("problemid")
    return pair_links.select(
        "examid", "problemid", tag,
        (F.col("links") / F.sum("links").over(per_question)).alias("proportion"),
    )


def tag_multiplicity(pair_links: DataFrame, tag: str) -> DataFrame:
    """k per (examid, tag): link rows naming the tag on the exam's paper."""
    return pair_links.groupBy("examid", tag).agg(F.sum("links").cast("long").alias("k"))


def point_catalog(weights: DataFrame, context: DataFrame, syllabus_points: DataFrame) -> DataFrame:
    """Tested leaf points of each exam, from the exam's own syllabus."""
    tested = weights.select("examid", "pointid").distinct()
    syllabus = tested.join(context.select("examid", "syllabusid"), "examid")
    points = syllabus_points.dropDuplicates(["syllabusid", "pointid"])
    return syllabus.join(points, ["syllabusid", "pointid"]).select(
        "examid", "pointid", "pointname", "parentid", "topid", "classhour",
        recode_frequency(F.col("frequency")).alias("frequency"),
    )


def type_catalog(weights: DataFrame, questiontype_analysis: DataFrame) -> DataFrame:
    """Tested question types of each exam; the type catalog has no syllabus."""
    tested = weights.select("examid", "questiontypeid").distinct()
    types = questiontype_analysis.dropDuplicates(["id"]).select(
        F.col("id").alias("questiontypeid"),
        F.col("questiontype_name").alias("questiontypename"),
        F.col("parent_id").alias("parentid"),
        F.col("top_id").alias("topid"),
        recode_frequency(F.col("exam_frequency")).alias("frequency"),
    )
    return tested.join(types, "questiontypeid").select(
        "examid", "questiontypeid", "questiontypename", "parentid", "topid", "frequency"
    )


def tag_values(weights: DataFrame, papers: DataFrame, catalog: DataFrame, tag: str, out: str) -> DataFrame:
    """Marks each catalogued tag is worth: sum of problemscore x proportion.

    Shares of tags missing from the catalog are dropped, not redistributed.
    """
    marks = papers.select("problemid", "problemscore")
    worth = (
        weights.join(marks, "problemid")
        .groupBy("examid", tag)
        .agg(F.sum(F.col("problemscore") * F.col("proportion")).alias(out))
    )
    return catalog.select("examid", tag).join(worth, ["examid", tag])


def top_point_values(point_values: DataFrame, context: DataFrame, syllabus_points: DataFrame,
                     multiplicity: DataFrame | None = None) -> DataFrame:
    """Marks each top-level topic is worth, summed over its tested leaves.

    The name comes from the exam's syllabus row whose pointid is the topic
    id (NULL if none). With ``multiplicity`` each leaf counts k times.
    """
    leaves = point_values.where(F.col("topid").isNotNull())
    weight = F.lit(1)
    if multiplicity is not None:
        leaves = leaves.join(multiplicity, ["examid", "pointid"], "left")
        weight = F.coalesce(F.col("k"), F.lit(1))
    tops = leaves.groupBy("examid", "topid").agg(
        F.sum(weight * F.col("pointscore")).alias("pointscore")
    )
    names = (
        context.select("examid", "syllabusid")
        .join(
            syllabus_points.select("syllabusid", F.col("pointid").alias("topid"), "pointname")
            .dropDuplicates(["syllabusid", "topid"]),
            "syllabusid",
        )
        .select("examid", "topid", "pointname")
    )
    return tops.join(names, ["examid", "topid"], "left").select(
        "examid", F.col("topid").alias("pointid"), "pointname", "pointscore"
    )


def tagged_papers(papers: DataFrame, weights: DataFrame, values: DataFrame, tag: str, value_col: str) -> DataFrame:
    """Each exam's tags as lists: ``tags`` of (tag, worth, shares), where shares hold (problemnumber, proportion).

    An exam has as many rows as it takes to keep a list to :data:`TAGS_A_ROW`.
    """
    shares = papers.select("examid", "problemnumber", "problemid").join(weights.select("problemid", tag, "proportion"), "problemid").groupBy(
        "examid", tag).agg(F.sort_array(F.collect_list(F.struct("problemnumber", "proportion"))).alias("shares"))
    nth = F.row_number().over(Window.partitionBy("examid").orderBy(tag))
    listed = values.select("examid", F.col(tag), F.col(value_col).alias("worth")).join(shares, ["examid", tag]).withColumn("_row", F.ceil(nth / TAGS_A_ROW))
    return listed.groupBy("examid", "_row").agg(
        F.sort_array(F.collect_list(F.struct(F.col(tag).alias("tag"), "worth", "shares"))).alias("tags")).drop("_row")


def marks_by_tag(totals: DataFrame, tagged: DataFrame) -> DataFrame:
    """Students with ``tags``, the marks they earned on each of the paper's tags: (tag, worth, earned).

    ``totals`` hold each student's marks (:func:`examlens.operators.roster.student_totals`),
    ``tagged`` are :func:`tagged_papers`. All of a student's marks are in one
    row, so nothing is shuffled or grouped. Questions left blank add nothing,
    but still count in what a tag is worth; without any mark on a tag's
    questions ``earned`` is NULL.
    """
    none = F.lit(None).cast("double")

    def earned(shares):
        parts = F.transform(shares, lambda s: F.col("marks")[s["problemnumber"]] * s["proportion"])
        return F.aggregate(parts, none, lambda done, part: F.coalesce(done + part, done, part))

    summed = F.transform("tags", lambda t: F.struct(t["tag"].alias("tag"), t["worth"].alias("worth"), earned(t["shares"]).alias("earned")))
    return totals.join(tagged, "examid").select("examid", "classesid", "studentid", "studentname", "totalscore", summed.alias("tags"))


def tag_mastery(students: DataFrame, tag: str, value_col: str, score_out: str, rate_out: str) -> DataFrame:
    """Per student and tested tag: marks earned (sum of studentscore x share) and rate, from :func:`marks_by_tag`."""
    return students.select("examid", "classesid", "studentid", "studentname", "totalscore", F.inline("tags")).where("earned is not null").select(
        "examid", "classesid", "studentid", "studentname", "totalscore", F.col("tag").alias(tag),
        F.col("earned").alias(score_out), F.col("worth").alias(value_col), ratio(F.col("earned"), F.col("worth")).alias(rate_out))


def class_top_point_rates(mastery: DataFrame, point_values: DataFrame, top_values: DataFrame,
                          by: list[str], multiplicity: DataFrame | None = None) -> DataFrame:
    """Group-level rate on each top topic.

    Per group (``by`` is the class key, or just examid to pool an exam's
    classes) and leaf, the mean of the students' leaf marks; these means are
    summed per top topic and divided by the topic's value. With
    ``multiplicity`` each leaf mean counts k times (``top_values`` must then
    be the legacy values).
    """
    means = mastery.groupBy(*by, "pointid").agg(F.avg("studentpointscore").alias("_mean"))
    leaves = point_values.where(F.col("topid").isNotNull()).select("examid", "pointid", "topid")
    j = means.join(leaves, ["examid", "pointid"])
    weight = F.lit(1)
    if multiplicity is not None:
        j = j.join(multiplicity, ["examid", "pointid"], "left")
        weight = F.coalesce(F.col("k"), F.lit(1))
    per_top = j.groupBy(*by, "topid").agg(F.sum(weight * F.col("_mean")).alias("studentpointscore"))
    tops = top_values.select("examid", F.col("pointid").alias("topid"), "pointname", "pointscore")
    return per_top.join(tops, ["examid", "topid"]).select(
        *by, F.col("topid").alias("pointid"), "pointname", "studentpointscore", "pointscore",
        ratio(F.col("studentpointscore"), F.col("pointscore")).alias("pointrate"),
    )


def student_top_point_mastery(mastery: DataFrame, point_values: DataFrame, top_values: DataFrame,
                              multiplicity: DataFrame | None = None) -> DataFrame:
    """Per student and top topic: summed leaf marks over the topic's value.

    The value counts all the topic's tested leaves, answered or not. With
    ``multiplicity`` each leaf's marks count k^2 times, as in the fanned-out
    original, so rates can exceed 1.
    """
    leaves = point_values.where(F.col("topid").isNotNull()).select("examid", "pointid", "topid")
    j = mastery.join(leaves, ["examid", "pointid"])
    weight = F.lit(1)
    if multiplicity is not None:
        j = j.join(multiplicity, ["examid", "pointid"], "left")
        k = F.coalesce(F.col("k"), F.lit(1))
        weight = k * k
    per_top = j.groupBy("examid", "classesid", "studentid", "studentname", "topid").agg(
        F.sum(weight * F.col("studentpointscore")).alias("studentpointscore")
    )
    tops = top_values.select("examid", F.col("pointid").alias("topid"), "pointname", "pointscore")
    return per_top.join(tops, ["examid", "topid"]).select(
        "examid", "classesid", "studentid", "studentname", F.col("topid").alias("pointid"), "pointname",
        "studentpointscore", "pointscore",
        ratio(F.col("studentpointscore"), F.col("pointscore")).alias("pointrate"),
    )
