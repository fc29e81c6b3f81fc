"""Fields after a leading comma, exact sums of marks, and the order of equal priorities, on made-up rows."""

from examlens.functions.plan import sum_of_marks, worst_rank
from examlens.sources import sheets


def test_blank_first_field_keeps_the_others(spark):
    lines = spark.createDataFrame([("a.csv", 1, ",sid,no,name,1"), ("a.csv", 3, ",s1,01,Al,5"), ("a.csv", 4, ",,,,,")], "sheetname string, lineno int, line string")
    got = [(r["examid"], r["studentid"], r["studentscore"]) for r in sheets.score_sheet_long(lines).collect()]
    assert got == [("", "s1", 5.0)]
    assert [(r["lineno"], r["reason"]) for r in sheets.sheet_line_rejects(lines).collect()] == [(4, "too_many_fields")]


def test_equal_totals_in_tenths_share_a_rank(spark):
    marks = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", 0.3), ("b", 0.3), ("b", 0.2), ("b", 0.1), ("c", 0.5)], "s string, m double").coalesce(1)
    totals = marks.groupBy("s").agg(sum_of_marks("m").alias("total")).selectExpr("'g' g", "s", "total")
    assert {r["s"]: r["rank"] for r in worst_rank(totals, ["g"], "total", "rank").collect()} == {"a": 2, "b": 2, "c": 3}
