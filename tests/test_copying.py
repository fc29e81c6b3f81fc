"""Students who lost the same marks, against all pairs one by one, on made-up marks."""

import itertools
import random

import pytest

from examlens.operators import copying


@pytest.mark.parametrize("together, at_once, losses", [(8192, 1024, 2048), (15, 4, 7)])
def test_no_pair_is_missed_however_an_exam_is_split(spark, together, at_once, losses):
    rng = random.Random(3)
    marks = {(e, f"s{i}"): {q: rng.choice([0.0, 1.0, 1.5, 4.0]) for q in range(rng.choice([4, 8, 12]))} for e in "EF" for i in range(40 if e == "E" else 7)}
    rows = [(e, f"c{int(s[1:]) % 3}", s, q, m, 4.0) for (e, s), given in marks.items() for q, m in given.items()]
    lost = {k: {x for x in given.items() if x[1] < 4} for k, given in marks.items()}
    expected = {}
    for a, b in itertools.combinations(sorted(lost), 2):
        shared = len(lost[a] & lost[b])
        if a[0] == b[0] and shared >= 3 and shared / len(lost[a] | lost[b]) >= 0.4:
            expected[*a, b[1]] = (shared, shared / len(lost[a] | lost[b]), int(a[1][1:]) % 3 == int(b[1][1:]) % 3)
    rates = spark.createDataFrame(rows, "examid string, classesid string, studentid string, problemnumber int, studentscore double, problemscore double")
    got = copying.answer_copying(rates, min_shared=3, min_similarity=0.4, together=together, at_once=at_once, losses_at_once=losses).collect()
    assert len(got) == len(expected) > 10 and {tuple(r[:3]): tuple(r[3:]) for r in got} == expected
