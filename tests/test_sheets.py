"""Score-sheet parsing against a plain-Python model, on odd hand-made sheets and the given table."""

import os

from examlens.sources import sheets
from sheet_model import parse

# Made-up sheets for the test: two widths, a repeated and a non-numeric label,
# a quoted name with a comma and a doubled quote, a name with spaces, an
# absent marker, bad quotes, too many fields, a blank line, a file without line 1.
LINES = [
    ("a.csv", 1, "exam,student,number,name,1,2,3,2,x,"),
    ("a.csv", 2, "max,,,,10,10,10,10,10,"),
    ("a.csv", 3, 'E1,s1,01,"Lee, ""Al""",5,7,,9,1,'),
    ("a.csv", 4, "E1,s2,02,  Mo ,5,absent,3.0,1,1,"),
    ("a.csv", 5, "E1,s3,03,Ng,,,,,,"),
    ("a.csv", 6, 'E1,s4,04,"bad,1,2'),
    ("a.csv", 7, "E1,s5,05,Oz,1,1,1,1,1,,extra"),
    ("a.csv", 8, "   "),
    ("a.csv", 9, "E1,s6,06,Pi,10"),
    ("b.csv", 1, "试卷ID,学生ID,学号,学生姓名,1,2"),
    ("b.csv", 2, ",,,,3,4"),
    ("b.csv", 3, "E2,s1,01,王小明,3,4"),
    ("b.csv", 4, "E2,s2,02,李　华,3,4"),
    ("c.csv", 3, "E3,s9,09,Zed,1"),
]


def test_hand_made_sheets(spark):
    df = spark.createDataFrame(LINES, "sheetname string, lineno int, line string")
    exp_long, exp_rej = parse(LINES)
    assert sorted(tuple(r) for r in sheets.score_sheet_long(df).collect()) == sorted(exp_long)
    assert sorted(tuple(r) for r in sheets.sheet_line_rejects(df).collect()) == sorted(exp_rej)
    reasons = {r[1]: r[3] for r in exp_rej}
    assert reasons == {6: "bad_quotes", 7: "too_many_fields", 3: "no_header"}
    names = {(r[0], r[3]): r[4] for r in exp_long}
    assert names[("a.csv", "s1")] == 'Lee, "Al"' and names[("a.csv", "s2")] == "  Mo "
    # kept columns are labels 1, 2, 3 (the second "2", "x" and "" are dropped);
    # totals s1 12, s6 10, s2 8 and the all-blank s3 0, which is ranked but has no rows
    ranks = {(r[0], r[3]): (r[5], r[6]) for r in exp_long}
    assert ranks[("a.csv", "s1")] == (12.0, 1)
    assert ranks[("a.csv", "s6")] == (10.0, 2)
    assert ranks[("a.csv", "s2")] == (8.0, 3)
    assert ("a.csv", "s3") not in ranks


def test_given_sheets(spark, small_dir):
    df = spark.read.parquet(os.path.join(small_dir, "sheet_lines.parquet"))
    exp_long, exp_rej = parse([tuple(r) for r in df.collect()])
    assert sorted(tuple(r) for r in sheets.score_sheet_long(df).collect()) == sorted(exp_long)
    assert sorted(tuple(r) for r in sheets.sheet_line_rejects(df).collect()) == sorted(exp_rej)


def test_read_whole_files_round_trip(spark, tmp_path):
    d = tmp_path / "sheets"
    d.mkdir()
    (d / "x.csv").write_text("exam,student,number,name,1,2\n,,,,5,5\nE1,s1,01,Al,5,4\nE1,s2,02,Bo,,5\n", encoding="utf-8")
    lines = sheets.read_sheet_files(spark, str(d))
    rows = sorted((r["lineno"], r["line"]) for r in lines.collect())
    assert [n for n, _ in rows] == [1, 2, 3, 4]
    long_rows = sheets.score_sheet_long(lines).collect()
    assert sorted((r["studentid"], r["problemnumber"], r["studentscore"], r["classrank"]) for r in long_rows) == [
        ("s1", 1, 5.0, 1), ("s1", 2, 4.0, 1), ("s2", 2, 5.0, 2),
    ]


def test_cells_that_cannot_count(spark):
    # made-up sheet for the test: s2 has no class, "ghost" is unknown, question 9 is not on the paper
    lines = spark.createDataFrame(
        [("s.csv", 1, "e,s,n,name,1,2,9,note"), ("s.csv", 2, ",,,,"), ("s.csv", 3, 'E1,s1,01,Al,11,"absent, ill",1,x'),
         ("s.csv", 4, "E1,s2,02,Bo,5, ,"), ("s.csv", 5, "E1,ghost,03,Cy,-1"), ("s.csv", 6, "E1,s1,01,Al,-1,10"), ("s.csv", 7, "E1,s1,01,Al,1,2,3,4,5")],
        "sheetname string, lineno int, line string")
    student = spark.createDataFrame([("s1", "C1"), ("s2", None)], "studentid string, classesid string")
    paper = spark.createDataFrame([("E1", 1, 10.0), ("E1", 2, 10.0)], "examid string, questionno int, score double")
    got = {(r["lineno"], r["problemnumber"]): (r["celltext"], r["reason"]) for r in sheets.sheet_cell_rejects(lines, student, paper).collect()}
    assert got == {
        (3, 1): ("11", "out_of_range"), (3, 2): ("absent, ill", "not_a_number"), (3, 9): ("1", "not_on_paper"),
        (4, 1): ("5", "no_class"), (5, 1): ("-1", "unknown_student"), (6, 1): ("-1", "out_of_range")}
