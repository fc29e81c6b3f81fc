"""Marks on more tags than one list holds, on made-up marks."""

from examlens.operators import attribution as at


def test_a_paper_with_many_tags_is_split_over_rows(spark):
    tags = [f"p{i:02}" for i in range(at.TAGS_A_ROW * 2 + 1)]
    papers = spark.createDataFrame([("E", i, f"q{i}", 4.0) for i in range(len(tags))], "examid string, problemnumber int, problemid string, problemscore double")
    weights = spark.createDataFrame([("E", f"q{i}", t, 0.5) for i in range(len(tags)) for t in {tags[i], tags[i - 1]}], "examid string, problemid string, pointid string, proportion double")
    values = spark.createDataFrame([("E", t, 4.0) for t in tags], "examid string, pointid string, pointscore double")
    totals = spark.createDataFrame([("E", "C", "s", "Ada", 3.0, {0: 1.0, 1: 2.0})], "examid string, classesid string, studentid string, studentname string, totalscore double, marks map<int,double>")
    students = at.marks_by_tag(totals, at.tagged_papers(papers, weights, values, "pointid", "pointscore"))
    assert [len(r["tags"]) for r in students.collect()].count(at.TAGS_A_ROW) == 2
    got = at.tag_mastery(students, "pointid", "pointscore", "marks", "rate").collect()
    # half of a question's marks go to its own tag, half to the one before it; a tag without a mark has no row
    assert {r["pointid"]: (r["marks"], r["rate"]) for r in got} == {tags[0]: (1.5, 0.375), tags[1]: (1.0, 0.25), tags[-1]: (0.5, 0.125)}
