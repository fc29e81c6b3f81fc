"""Trends and the class heat map on hand-worked rows made up for the test."""

import datetime as dt

from examlens.operators.progress import class_point_heatmap, exam_trend


def test_exam_trend(spark):
    day = lambda d: dt.datetime(2026, 1, d)
    roster = spark.createDataFrame(
        [("E1", "s1", 75.0, 3), ("E2", "s1", 90.0, 1), ("E3", "s1", 60.0, 2), ("E4", "s1", 50.0, 9), ("E2", "s2", 10.0, 5), ("E9", "s1", 1.0, 1)],
        "examid string, studentid string, totalscore double, classrank int")
    exam = spark.createDataFrame(
        [("E1", 150.0, "SY", day(1)), ("E2", 120.0, "SY", day(2)), ("E3", None, "SY", day(2)), ("E4", 100.0, "other", day(3))],
        "id string, examtotalscore double, syllabusid string, examdate timestamp")
    got = {r["examid"]: (r["previousexamid"], r["totalrate"], r["ratechange"], r["classrank"], r["rankchange"]) for r in exam_trend(roster, exam).collect()}
    assert got == {"E2": ("E1", 0.75, 0.25, 1, 2), "E3": ("E2", None, None, 2, -1)}


def test_class_point_heatmap(spark):
    roster = spark.createDataFrame([("E1", "s1", "C1"), ("E1", "s2", "C1"), ("E1", "s3", "C2"), ("E2", "s1", "C1")], "examid string, studentid string, classesid string")
    weak = spark.createDataFrame([("E1", "s1", "A"), ("E1", "s2", "A"), ("E1", "s2", "B")], "examid string, studentid string, pointid string")
    catalog = spark.createDataFrame([("E1", "A", "algebra"), ("E1", "B", "angles")], "examid string, pointid string, pointname string")
    got = {tuple(r) for r in class_point_heatmap(roster, weak, catalog).collect()}
    assert got == {("E1", "C1", "A", "algebra", 2, 2, 1.0), ("E1", "C1", "B", "angles", 2, 1, 0.5), ("E1", "C2", "A", "algebra", 1, 0, 0.0), ("E1", "C2", "B", "angles", 1, 0, 0.0)}
