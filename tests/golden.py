"""A hand-worked case: one exam out of 150, three questions, four students.

Question 1 (40 marks) tests point A and type X; question 2 (60) tests A and B,
type Y; question 3 (50) tests C, types X and Y. Leaves A, B sit under top
topic T1 and C under T2; T3 is in the syllabus but untested. Student s3
left question 3 blank; s4 has a half-mark total. All names and ids are made
up for the test. Extra rows exercise the cleaning rules: a file loaded twice,
a later re-mark, a name with trailing spaces, an unknown student and a
question number not on the paper.
"""

from __future__ import annotations

import datetime as dt

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)
T1 = dt.datetime(2026, 3, 2, 8, 0, 0)
T2 = dt.datetime(2026, 4, 1, 8, 0, 0)


def tables(spark):
    from examlens.sources.tables import SCHEMAS

    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    sheet = {
        "s1": [40, 30, 30], "s2": [20, 60, 20], "s3": [30, 30, None], "s4": [40, 50, 30.5],
    }
    names = {"s1": "Ada", "s2": "Bo", "s3": "Cy", "s4": "Di"}
    scores = []
    for sid, cells in sheet.items():
        for q, v in enumerate(cells, start=1):
            if v is not None:
                scores.append(("E1", sid, names[sid], q, float(v), "m1", T0, "f1.csv", T1))
    # the same file loaded twice (identical rows, same loadedat)
    scores.append(("E1", "s1", "Ada", 1, 40.0, "m1", T0, "f1.csv", T1))
    # an earlier, superseded mark for s2 question 2, with trailing spaces in the name
    scores.append(("E1", "s2", "Bo  ", 2, 10.0, "m1", T0, "f0.csv", T0))
    # a re-mark that blanks a cell that never counted, and rows that drop out
    scores.append(("E1", "s3", "Cy", 3, 45.0, "m2", T0, "f0.csv", T0))
    scores.append(("E1", "s3", "Cy", 3, None, "m2", T2, "fix.csv", T2))
    scores.append(("E1", "ghost", "Nobody", 1, 10.0, "m1", T0, "f1.csv", T1))
    scores.append(("E1", "s1", "Ada", 9, 5.0, "m1", T0, "f1.csv", T1))
    points = [
        ("SY", "T1", "T1", None, None, None, None),
        ("SY", "T2", "T2", None, None, None, None),
        ("SY", "T3", "T3", None, None, None, None),
        ("SY", "A", "A", "T1", "T1", 4.0, 4),
        ("SY", "B", "B", "T1", "T1", 8.0, 3),
        ("SY", "C", "C", "T2", "T2", 2.0, 2),
    ]
    return {
        "problem_scores": df("problem_scores", scores),
        "student": df("student", [(s, "H1", "C1", f"00{i}", names[s]) for i, s in enumerate(names, 1)]),
        "exam": df("exam", [("E1", "Mock exam", 150.0, "SY", T0)]),
        "exam_question": df("exam_question", [("q1", "E1", 1, 40.0), ("q2", "E1", 2, 60.0), ("q3", "E1", 3, 50.0)]),
        "exam_question_point": df("exam_question_point", [("q1", "A"), ("q2", "A"), ("q2", "B"), ("q3", "C")]),
        "exam_questiontype": df("exam_questiontype", [("q1", "X"), ("q2", "Y"), ("q3", "X"), ("q3", "Y")]),
        "syllabus_points": df("syllabus_points", points),
        "syllabus_top_point": df("syllabus_top_point", [("SY", "T1", 0.5), ("SY", "T2", 0.3), ("SY", "T3", 0.2)]),
        "questiontype_analysis": df("questiontype_analysis", [("X", "type X", "P", "G", 1), ("Y", "type Y", "P", "G", 2)]),
        "score_interval": df("score_interval", [(60, 55, 65), (100, 95, 105), (120, 115, 125)]),
    }
