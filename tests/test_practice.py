"""Practice papers against a plain ranking, and year records of merged sources, on made-up rows."""

import datetime as dt
import random

import golden

from examlens.operators.recommend import practice_papers


def test_papers_match_a_plain_ranking(spark):
    rng = random.Random(3)
    exams = [(f"E{i:02}", rng.choice("ST"), dt.datetime(2026, 1, rng.randint(1, 6))) for i in range(24)]
    weights, shares = [], {}
    for exam, syllabus, _ in exams:
        for q in range(5):
            points = rng.sample("abcd", rng.choice([1, 1, 2]))
            shares[exam, f"{exam}q{q}"] = {f"{syllabus}{p}": 1 / len(points) for p in points}
            weights += [(exam, f"{exam}q{q}", p, w) for p, w in shares[exam, f"{exam}q{q}"].items()]
    sat = {(rng.choice(exams)[0], f"s{i % 12}") for i in range(50)}
    syllabi = {e: (s, d) for e, s, d in exams}
    plans = [(e, "C", s, f"{syllabi[e][0]}{p}", rng.choice([0.5, 1.0, 2.0])) for e, s in sorted(sat) for p in rng.sample("abcde", rng.randint(1, 3))]
    got = practice_papers(
        spark.createDataFrame(plans, "examid string, classesid string, studentid string, pointid string, differencescore double"),
        spark.createDataFrame(sorted(sat), "examid string, studentid string"),
        spark.createDataFrame(weights, "examid string, problemid string, pointid string, proportion double"),
        spark.createDataFrame(exams, "id string, syllabusid string, examdate timestamp"), size=4)
    want = set()
    for exam, student in sat:
        need = {p: g for e, _, s, p, g in plans if (e, s) == (exam, student)}
        found = [(round(sum(need.get(p, 0) * w for p, w in of.items()), 9), source, q) for (source, q), of in shares.items()
                 if (source, student) not in sat and set(of) & set(need)]
        found.sort(key=lambda x: (-x[0], -syllabi[x[1]][1].timestamp(), x[2]))
        want |= {(exam, student, i, q, source, b) for i, (b, source, q) in enumerate(found[:4], 1)}
    assert {(r["examid"], r["studentid"], r["rank"], r["problemid"], r["sourceexamid"], round(r["benefit"], 9)) for r in got.collect()} == want
