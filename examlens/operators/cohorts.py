"""Peer cohorts: score bands, cohort baselines and weak tags.

A *band* is an anchor total with inclusive bounds; bands overlap, so a
student sits in several. The cohort of a band in a class is the class's
students whose total falls in it (the student whose own total is the anchor
included). A student's tag is *weak* when their rate trails the cohort of the
band anchored at their own total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens.functions.numeric import ratio, round_half_up, snap
from examlens.operators.attribution import TAGS_A_ROW


def score_bands(source: DataFrame) -> DataFrame:
    """Typed bands: anchor (int), inclusive lower and upper bound (int)."""
    return source.select(
        F.col("totalscore").cast("int").alias("anchor"),
        F.col("interval_min").cast("int").alias("interval_min"),
        F.col("interval_max").cast("int").alias("interval_max"),
    ).dropDuplicates(["anchor"])


def _in_band(total: str):
    return (F.col("interval_min") <= F.col(total)) & (F.col(total) <= F.col("interval_max"))


def band_cells(bands: DataFrame) -> DataFrame:
    """Bands cut into cells for an equi-join: (anchor, bounds, _size, _cell), at most 17 rows a band.

    A band's cells are 1, 16, 256, ... wide, the narrowest size of which 16
    reach over it, so a wide or open-ended band costs no more than a narrow one.
    """
    width = F.col("interval_max").cast("long") - F.col("interval_min").cast("long")
    sizes = F.array(*(F.lit(16**i).cast("long") for i in range(9)))
    size = F.element_at(F.filter(sizes, lambda s: s * 16 >= width), 1)
    cell = lambda bound: F.floor(F.col(bound) / F.col("_size"))
    return bands.where("interval_min <= interval_max").withColumn("_size", size).withColumn(
        "_cell", F.explode(F.sequence(cell("interval_min"), cell("interval_max"))))


def band_join(df: DataFrame, bands: DataFrame, total: str) -> DataFrame:
    """Rows of ``df`` paired with every band whose inclusive bounds hold ``total``.

    ``bands`` are :func:`band_cells`. A row looks up the cell that holds its
    total, once for every cell size in use (a single one as long as bands are
    equally wide), and the exact bounds are checked after that: an equi-join, never a pass
    over all bands.
    """
    sizes = bands.agg(F.collect_set("_size")).scalar()
    keyed = df.withColumn("_size", F.explode(sizes)).withColumn("_cell", F.floor(F.col(total) / F.col("_size")))
    return keyed.join(bands, ["_size", "_cell"]).where(_in_band(total)).drop("_size", "_cell")


def band_membership(roster: DataFrame, bands: DataFrame) -> DataFrame:
    """Roster students with every band their total falls into.

    ``bands`` is small enough for Spark to broadcast (see :func:`band_join`),
    so the roster streams through the join with no shuffle.
    """
    return band_join(roster, bands, "totalscore").select(
        "examid", "classesid", "studentid",
        F.col("anchor").alias("totalscore"),
        F.col("totalscore").alias("studenttotal"),
    )


def by_class(df: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows dealt out by class, to ``parts`` tasks if given."""
    return df.repartition(*([parts] if parts else []), "examid", "classesid")


def own_anchor(total: str, floor_total: bool = False):
    """The anchor that a student's own band must have: the total itself, or the total rounded down."""
    return F.floor(total).cast("double") if floor_total else F.col(total)


def anchored_bands(roster: DataFrame, bands: DataFrame, catalog: DataFrame, tag: str, floor_total: bool = False) -> DataFrame:
    """Per class, ``_bands``: the bands anchored at the total of a student of the class, if its exam has tags.

    ``bands`` are :func:`score_bands`. A class has about a third of the bands
    that hold one of its totals, so comparing students with these alone saves most of the sums.
    """
    tagged = catalog.where(F.col(tag).isNotNull()).select("examid")
    held = roster.select("examid", "classesid", own_anchor("totalscore", floor_total).alias("_own")).join(
        bands, F.col("_own") == F.col("anchor").cast("double"))
    return held.groupBy("examid", "classesid").agg(
        F.collect_set(F.struct("anchor", "interval_min", "interval_max")).alias("_bands")).join(tagged, "examid", "left_semi")


def cohort_sums(students: DataFrame, bands: DataFrame, parts: int | None = None, anchored: DataFrame | None = None) -> DataFrame:
    """Per class, band and list of tags, ``sums``: for each tag (size, rated, total), the students, known rates and their sum.

    ``students`` hold lists of tags (:func:`examlens.operators.attribution.marks_by_tag`),
    already dealt out :func:`by_class` to ``parts`` tasks. Each meets the bands
    that hold its total, and all tags of a list are summed side by side. With
    ``anchored`` (:func:`anchored_bands`) only those bands are summed.
    """
    rates = students.select("examid", "classesid", "totalscore", F.col("tags.tag").alias("listed"), "tags")
    if anchored is None:
        banded = band_join(rates, bands, "totalscore")
    else:
        own = by_class(anchored, parts).select("examid", "classesid", F.inline("_bands"))
        banded = rates.join(own.hint("merge"), ["examid", "classesid"]).where(_in_band("totalscore"))

    def summed(i: int):
        one = F.get("tags", F.lit(i))
        rate = ratio(one["earned"], one["worth"])
        return F.struct(F.count(one["earned"]).alias("size"), F.count(rate).alias("rated"), F.sum(rate).alias("total"))

    return banded.groupBy("examid", "classesid", "anchor", "listed").agg(F.array(*map(summed, range(TAGS_A_ROW))).alias("sums"))


def _mean(anchor: str, full_mark: float, size):
    """A cohort's mean rate; a cohort of one falls back to anchor / full_mark."""
    mean = F.when(F.col("rated") > 0, ratio(F.col("total"), F.col("rated")))
    return F.when(size > 1, mean).otherwise(F.col(anchor) / F.lit(full_mark))


def _sized(df: DataFrame, tag: str, multiplicity: DataFrame | None) -> DataFrame:
    """With ``multiplicity``, cohorts are k times as large (the fanned-out original)."""
    if multiplicity is None:
        return df
    return df.join(multiplicity, ["examid", tag], "left").withColumn("size", F.coalesce(F.col("k"), F.lit(1)) * F.col("size")).drop("k")


def cohort_baseline(mastery: DataFrame, bands: DataFrame, tag: str, rate_col: str, out: str,
                    full_mark: float = 150.0, multiplicity: DataFrame | None = None,
                    parts: int | None = None, anchored: DataFrame | None = None) -> DataFrame:
    """Per class, band and tag: cohort size and the cohort's mean rate.

    ``mastery`` has a student's ``tags`` as lists (see :func:`cohort_sums`), or
    a row for each tag with its rate in ``rate_col``. A cohort of one falls back to anchor / full_mark.
    With ``multiplicity`` the size is k x count (the fanned-out original), and
    the fallback applies only when that product is 1; the mean is unchanged by
    the copies.
    """
    if "tags" not in mastery.columns:
        rate = F.col(rate_col)
        one = F.struct(F.col(tag).alias("tag"), F.when(rate.isNotNull(), 1.0).alias("worth"), F.coalesce(rate, F.lit(0.0)).alias("earned"))
        mastery = mastery.withColumn("tags", F.array(one))
        mastery = by_class(mastery, parts)
    sums = cohort_sums(mastery, bands, parts, anchored)
    each = sums.select("examid", "classesid", "anchor", F.inline(F.arrays_zip("listed", "sums"))).where("listed is not null and sums.size > 0")
    sized = _sized(each.select("examid", "classesid", "anchor", F.col("listed").alias(tag), "sums.*"), tag, multiplicity)
    return sized.select(
        "examid", "classesid", F.col("anchor").alias("totalscore"), tag,
        F.col("size").cast("int").alias("student"), _mean("anchor", full_mark, F.col("size")).alias(out),
    )


def weak_tags(students: DataFrame, bands: DataFrame, anchored: DataFrame, catalog: DataFrame, tag: str, name_col: str,
              s_out: str, b_out: str, full_mark: float = 150.0, multiplicity: DataFrame | None = None,
              min_gap: float | None = None, floor_total: bool = False, parts: int | None = None) -> DataFrame:
    """Tags where a student trails the cohort anchored at their own total.

    The student's total must equal an anchor of ``bands`` exactly (120.5 matches
    none) unless ``floor_total`` rounds it down first. Keeps s < b (snapped) and,
    when ``min_gap`` is given, difference = round(b - s, 2) above it.

    ``students``, dealt out :func:`by_class`, have all their marks in a few rows. The
    class's cohorts (:func:`cohort_sums`) come out where its students are, and
    a student meets the one of their own total before the lists become a row for each tag.
    """
    cohorts = cohort_sums(students, bands, parts, anchored)
    anchors = bands.select(F.col("anchor").alias("_anchor"), F.col("anchor").cast("double").alias("_own"))
    own = students.withColumn("_own", own_anchor("totalscore", floor_total)).drop("totalscore").join(anchors, "_own")
    # Anchor and tags are compared within a condition: as keys of the join they would have both sides shuffled again.
    same = F.when(F.col("anchor") == F.col("_anchor"), F.col("tags.tag") == F.col("listed")).otherwise(False)
    met = own.join(cohorts, ["examid", "classesid"]).where(same)
    each = met.select("examid", "classesid", "studentid", "studentname", "anchor", F.inline(F.arrays_zip("tags", "sums"))).where("tags.earned is not null")
    sized = _sized(each.select("examid", "classesid", "studentid", "studentname", F.col("anchor").alias("totalscore"), F.col("tags.tag").alias(tag),
                               ratio(F.col("tags.earned"), F.col("tags.worth")).alias(s_out), "sums.*"), tag, multiplicity)
    s, b = F.col(s_out), F.col(b_out)
    trails = (s < b) & (snap(s) < snap(b))  # the first is cheap and rules out half
    compared = sized.withColumn(b_out, _mean("totalscore", full_mark, F.col("size"))).where(trails).withColumn("difference", round_half_up(b - s, 2))
    if min_gap is not None:
        compared = compared.where(F.col("difference") > F.lit(min_gap))
    return compared.join(catalog.select("examid", tag, name_col), ["examid", tag]).select(
        "examid", "classesid", "studentid", "studentname", "totalscore", tag, name_col,
        s_out, b_out, "difference",
    )
