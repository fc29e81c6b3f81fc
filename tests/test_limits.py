"""Marks, bands, labels and exam ids far from the usual, on made-up rows."""

import golden
import pytest
from pyspark.sql import functions as F

from examlens.functions.plan import sum_of_marks
from examlens.operators import cohorts
from examlens.operators.quality import question_discrimination
from examlens.plans.analysis import ExamAnalysis
from examlens.sources import sheets
from examlens.sources.tables import with_tables

LINES = "sheetname string, lineno int, line string"


@pytest.mark.parametrize("marks, total", [([1e13, 0.5], 1e13 + 0.5), ([1 / 3, 1 / 3, 1 / 3], 1.0), ([1e300, 1.0], 1e300), ([0.0, None], 0.0), ([None], None)])
def test_any_mark_is_summed(spark, marks, total):
    got = spark.createDataFrame([(m,) for m in marks], "m double").agg(sum_of_marks("m")).first()[0]
    assert got == (total if total is None else pytest.approx(total, rel=1e-15))


def test_a_huge_cell_does_not_stop_the_ingest(spark):
    lines = spark.createDataFrame([("a", 1, "e,s,n,name,1,2"), ("a", 3, "E,s1,1,Al,1e13,2"), ("a", 4, "E,s2,2,Bo,1,2")], LINES)
    assert {(r["studentid"], r["totalscore"], r["classrank"]) for r in sheets.score_sheet_long(lines).collect()} == {("s1", 1e13 + 2, 1), ("s2", 3.0, 2)}


def test_white_space_around_labels_and_cells_is_dropped(spark):
    lines = spark.createDataFrame([("a", 1, "e,s,n,name,\t1 ,　2 "), ("a", 3, "E,s1,1,Al,\t5, 6 ")], LINES)
    assert {(r["problemnumber"], r["studentscore"]) for r in sheets.score_sheet_long(lines).collect()} == {(1, 5.0), (2, 6.0)}


def test_bands_of_any_width(spark):
    bands = [(1, 0, 2147483647), (2, 5, 5), (3, -2147483648, 2147483647), (4, 3, 40), (5, 9, 8), (6, 7, 1000)]
    totals = [-3.0, 0.0, 4.5, 5.0, 40.0, 40.5, 1000.0, 1e9, 3e9]
    roster = spark.createDataFrame([("E", "C", str(i), t) for i, t in enumerate(totals)], "examid string, classesid string, studentid string, totalscore double")
    cells = cohorts.band_cells(cohorts.score_bands(spark.createDataFrame(bands, "totalscore int, interval_min int, interval_max int")))
    got = [(r["studenttotal"], r["totalscore"]) for r in cohorts.band_membership(roster, cells).collect()]
    assert sorted(got) == sorted((t, a) for t in totals for a, low, high in bands if low <= t <= high)


@pytest.mark.parametrize("floor_total, anchors", [(False, {10, 12}), (True, {10, 12, 13})])
def test_a_class_is_compared_only_with_bands_that_one_of_its_students_anchors(spark, floor_total, anchors):
    totals = {"a": 10.0, "b": 12.0, "c": 13.5, "d": 40.0}
    bands = cohorts.score_bands(spark.createDataFrame([(t, t - 2, t + 2) for t in range(30)], "totalscore int, interval_min int, interval_max int"))
    roster = spark.createDataFrame([("E", "C", s, t) for s, t in totals.items()], "examid string, classesid string, studentid string, totalscore double")
    mastery = roster.selectExpr("*", "'p' as pointid", "totalscore / 100 as rate")
    catalog = spark.createDataFrame([("E", "p"), ("E", "p"), ("F", "p")], "examid string, pointid string")
    anchored = cohorts.anchored_bands(roster, bands, catalog, "pointid", floor_total)
    every, some = ({r["totalscore"]: r for r in cohorts.cohort_baseline(mastery, cohorts.band_cells(bands), "pointid", "rate", "mean", anchored=a).collect()} for a in (None, anchored))
    assert set(some) == anchors and all(some[a]["student"] == every[a]["student"] and some[a]["mean"] == pytest.approx(every[a]["mean"]) for a in anchors)


@pytest.mark.parametrize("scale", [1 / 3000, 1.0, 1e13])
def test_discrimination_of_marks_of_any_size(spark, scale):
    marks = {"a": (1, 3, 2), "b": (0, 1, 2), "c": (1, 2, 2), "d": (None, 1, 2)}
    roster = [("E", s, scale * sum(x or 0 for x in m)) for s, m in marks.items()]
    rates = [("E", f"q{i}", i, s, scale * x, scale * sum(y or 0 for y in m)) for s, m in marks.items() for i, x in enumerate(m) if x is not None]
    got = question_discrimination(
        spark.createDataFrame(rates, "examid string, problemid string, problemnumber int, studentid string, studentscore double, totalscore double"),
        spark.createDataFrame(roster, "examid string, studentid string, totalscore double"))
    # by hand: q0 against 5, 3, 4, 3 and q1 against 3, 2, 3, 2; all have the same marks on q2
    assert {r["problemid"]: r["discrimination"] for r in got.collect()} == {"q0": 0.904534, "q1": 0.904534, "q2": None}


def _exams(spark, ids, blank=()):
    """The hand-worked exam under several ids; those in ``blank`` have lost their scores to a later re-mark."""
    t = golden.tables(spark)
    copies = F.explode(F.array(*(F.lit(i) for i in ids)))
    for name, column in (("problem_scores", "examid"), ("exam_question", "examid"), ("exam", "id")):
        t[name] = t[name].withColumn(column, copies)
    later = t["problem_scores"].where(F.col("examid").isin(*blank)).withColumn("studentscore", F.lit(None).cast("double")).withColumn("loadedat", F.lit(golden.T2) + F.expr("interval 1 day"))
    t["problem_scores"] = t["problem_scores"].unionByName(later)
    return ExamAnalysis(with_tables(spark, t), as_of=golden.T2)
