-- The exam analysis as plain SQL (DuckDB dialect), one named statement per
-- result, written straight from each result's definition. Inputs are views
-- named after the input tables. Each "-- name:" section is a query that may
-- read the sections above it; examlens.plans.sql_statements turns a section
-- into a standalone statement (WITH <earlier sections> SELECT ...).
-- Rounding rules: r9(x) = CAST(x AS DECIMAL(38,9)); round(r9(x), d) rounds
-- half away from zero; whole percentages truncate r9(x * 100). Report ids hash
-- the report name and the row key, NULL parts marked apart from any string.

-- name: cells_current
SELECT examid, studentid, problemnumber, trim(studentname, ' ') AS studentname, studentscore, loadedat
FROM (
    SELECT *, row_number() OVER (PARTITION BY examid, studentid, problemnumber ORDER BY loadedat DESC) AS rn
    FROM problem_scores
) WHERE rn = 1

-- name: clean_score_cells
SELECT examid, studentid, problemnumber, studentname, studentscore, loadedat
FROM cells_current WHERE studentscore IS NOT NULL

-- name: score_cell_rejects
SELECT * FROM (
    SELECT c.examid, c.studentid, c.problemnumber, c.studentscore,
        CASE
            WHEN c.studentscore IS NULL THEN 'blank_score'
            WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.studentid = c.studentid) THEN 'unknown_student'
            WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.studentid = c.studentid AND s.classesid IS NOT NULL) THEN 'no_class'
            WHEN NOT EXISTS (SELECT 1 FROM exam_question q WHERE q.examid = c.examid AND q.questionno = c.problemnumber) THEN 'not_on_paper'
            WHEN c.studentscore < 0 OR c.studentscore > (
                SELECT max(q.score) FROM exam_question q WHERE q.examid = c.examid AND q.questionno = c.problemnumber
            ) THEN 'out_of_range'
        END AS reason
    FROM cells_current c
) WHERE reason IS NOT NULL

-- name: roster_base
SELECT c.examid, c.studentid, s.classesid, s.schoolid, min(c.studentname) AS studentname,
    sum(c.studentscore) AS totalscore
FROM clean_score_cells c JOIN student s ON s.studentid = c.studentid AND s.classesid IS NOT NULL
GROUP BY c.examid, c.studentid, s.classesid, s.schoolid

-- name: class_roster
SELECT examid, studentid, classesid, studentname, totalscore,
    CAST(count(*) OVER (PARTITION BY examid, classesid ORDER BY totalscore DESC
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS classrank
FROM roster_base

-- name: exam_context
SELECT e.id AS examid, e.examtotalscore, e.syllabusid
FROM exam e WHERE e.id IN (SELECT examid FROM class_roster)

-- name: class_context
SELECT DISTINCT examid, schoolid, classesid FROM roster_base

-- name: target_scores
SELECT r.examid, r.studentid, r.totalscore,
    CASE WHEN r.totalscore + 5 > e.examtotalscore THEN e.examtotalscore ELSE r.totalscore + 5 END AS targetscore
FROM class_roster r LEFT JOIN exam e ON e.id = r.examid

-- name: exam_papers
SELECT q.examid, q.id AS problemid, q.questionno AS problemnumber, q.score AS problemscore
FROM exam_question q WHERE q.examid IN (SELECT examid FROM exam_context)

-- name: problem_rates
SELECT c.examid, r.classesid, c.studentid, c.problemnumber, p.problemid, p.problemscore, c.studentscore,
    c.studentscore / NULLIF(p.problemscore, 0) AS problemrate
FROM clean_score_cells c
JOIN class_roster r ON r.examid = c.examid AND r.studentid = c.studentid
JOIN exam_papers p ON p.examid = c.examid AND p.problemnumber = c.problemnumber

-- name: point_links
SELECT p.examid, p.problemid, l.pointid
FROM exam_question_point l JOIN exam_papers p ON p.problemid = l.examquestionid

-- name: point_weights
SELECT examid, problemid, pointid, CAST(count(*) AS DOUBLE) / any_value(n) AS proportion
FROM (SELECT *, count(*) OVER (PARTITION BY problemid) AS n FROM point_links)
GROUP BY examid, problemid, pointid

-- name: point_k
SELECT examid, pointid, count(*) AS k FROM point_links GROUP BY examid, pointid

-- name: point_catalog
SELECT DISTINCT w.examid, sp.pointid, sp.pointname, sp.parentid, sp.topid, sp.classhour,
    TRY_CAST(replace(replace(replace(CAST(sp.frequency AS VARCHAR), '2', '10'), '3', '50'), '4', '250') AS INTEGER) AS frequency
FROM (SELECT DISTINCT examid, pointid FROM point_weights) w
JOIN exam_context x ON x.examid = w.examid
JOIN syllabus_points sp ON sp.syllabusid = x.syllabusid AND sp.pointid = w.pointid

-- name: point_values
SELECT c.examid, c.pointid, c.topid, sum(p.problemscore * w.proportion) AS pointscore
FROM point_catalog c
JOIN point_weights w ON w.examid = c.examid AND w.pointid = c.pointid
JOIN exam_papers p ON p.problemid = w.problemid
GROUP BY c.examid, c.pointid, c.topid

-- name: top_point_names
SELECT DISTINCT x.examid, sp.pointid, sp.pointname
FROM exam_context x JOIN syllabus_points sp ON sp.syllabusid = x.syllabusid

-- name: top_point_values
SELECT a.examid, a.topid AS pointid, n.pointname, a.pointscore
FROM (SELECT examid, topid, sum(pointscore) AS pointscore FROM point_values WHERE topid IS NOT NULL GROUP BY examid, topid) a
LEFT JOIN top_point_names n ON n.examid = a.examid AND n.pointid = a.topid

-- name: top_point_values_legacy
SELECT a.examid, a.topid AS pointid, n.pointname, a.pointscore
FROM (
    SELECT v.examid, v.topid, sum(k.k * v.pointscore) AS pointscore
    FROM point_values v JOIN point_k k ON k.examid = v.examid AND k.pointid = v.pointid
    WHERE v.topid IS NOT NULL GROUP BY v.examid, v.topid
) a
LEFT JOIN top_point_names n ON n.examid = a.examid AND n.pointid = a.topid

-- name: type_links
SELECT p.examid, p.problemid, l.questiontypeid
FROM exam_questiontype l JOIN exam_papers p ON p.problemid = l.examquestionid

-- name: type_weights
SELECT examid, problemid, questiontypeid, CAST(count(*) AS DOUBLE) / any_value(n) AS proportion
FROM (SELECT *, count(*) OVER (PARTITION BY problemid) AS n FROM type_links)
GROUP BY examid, problemid, questiontypeid

-- name: type_k
SELECT examid, questiontypeid, count(*) AS k FROM type_links GROUP BY examid, questiontypeid

-- name: type_catalog_tested
SELECT w.examid, w.questiontypeid, a.questiontype_name AS questiontypename, a.parent_id AS parentid,
    a.top_id AS topid,
    TRY_CAST(replace(replace(replace(CAST(a.exam_frequency AS VARCHAR), '2', '10'), '3', '50'), '4', '250') AS INTEGER) AS frequency
FROM (SELECT DISTINCT examid, questiontypeid FROM type_weights) w
JOIN questiontype_analysis a ON a.id = w.questiontypeid

-- name: type_values
SELECT c.examid, c.questiontypeid, sum(p.problemscore * w.proportion) AS questiontypescore
FROM type_catalog_tested c
JOIN type_weights w ON w.examid = c.examid AND w.questiontypeid = c.questiontypeid
JOIN exam_papers p ON p.problemid = w.problemid
GROUP BY c.examid, c.questiontypeid

-- name: student_point_mastery
SELECT a.examid, a.classesid, a.studentid, a.studentname, a.pointid, a.studentpointscore, v.pointscore,
    a.studentpointscore / NULLIF(v.pointscore, 0) AS pointrate
FROM (
    SELECT r.examid, r.classesid, r.studentid, ro.studentname, w.pointid,
        sum(r.studentscore * w.proportion) AS studentpointscore
    FROM problem_rates r
    JOIN class_roster ro ON ro.examid = r.examid AND ro.studentid = r.studentid
    JOIN point_weights w ON w.problemid = r.problemid
    GROUP BY r.examid, r.classesid, r.studentid, ro.studentname, w.pointid
) a JOIN point_values v ON v.examid = a.examid AND v.pointid = a.pointid

-- name: student_type_mastery
SELECT a.examid, a.classesid, a.studentid, a.studentname, a.questiontypeid, a.studentquestiontypescore,
    v.questiontypescore, a.studentquestiontypescore / NULLIF(v.questiontypescore, 0) AS questiontyperate
FROM (
    SELECT r.examid, r.classesid, r.studentid, ro.studentname, w.questiontypeid,
        sum(r.studentscore * w.proportion) AS studentquestiontypescore
    FROM problem_rates r
    JOIN class_roster ro ON ro.examid = r.examid AND ro.studentid = r.studentid
    JOIN type_weights w ON w.problemid = r.problemid
    GROUP BY r.examid, r.classesid, r.studentid, ro.studentname, w.questiontypeid
) a JOIN type_values v ON v.examid = a.examid AND v.questiontypeid = a.questiontypeid

-- name: class_leaf_means
SELECT m.examid, m.classesid, m.pointid, avg(m.studentpointscore) AS mean
FROM student_point_mastery m GROUP BY m.examid, m.classesid, m.pointid

-- name: class_top_point_rates
SELECT a.examid, a.classesid, a.topid AS pointid, t.pointname, a.s AS studentpointscore, t.pointscore,
    a.s / NULLIF(t.pointscore, 0) AS pointrate
FROM (
    SELECT m.examid, m.classesid, v.topid, sum(m.mean) AS s
    FROM class_leaf_means m JOIN point_values v ON v.examid = m.examid AND v.pointid = m.pointid
    WHERE v.topid IS NOT NULL GROUP BY m.examid, m.classesid, v.topid
) a JOIN top_point_values t ON t.examid = a.examid AND t.pointid = a.topid

-- name: class_top_point_rates_legacy
SELECT a.examid, a.classesid, a.topid AS pointid, t.pointname, a.s AS studentpointscore, t.pointscore,
    a.s / NULLIF(t.pointscore, 0) AS pointrate
FROM (
    SELECT m.examid, m.classesid, v.topid, sum(k.k * m.mean) AS s
    FROM class_leaf_means m JOIN point_values v ON v.examid = m.examid AND v.pointid = m.pointid
    JOIN point_k k ON k.examid = m.examid AND k.pointid = m.pointid
    WHERE v.topid IS NOT NULL GROUP BY m.examid, m.classesid, v.topid
) a JOIN top_point_values_legacy t ON t.examid = a.examid AND t.pointid = a.topid

-- name: student_top_point_mastery
SELECT a.examid, a.classesid, a.studentid, a.studentname, a.topid AS pointid, t.pointname,
    a.s AS studentpointscore, t.pointscore, a.s / NULLIF(t.pointscore, 0) AS pointrate
FROM (
    SELECT m.examid, m.classesid, m.studentid, m.studentname, v.topid, sum(m.studentpointscore) AS s
    FROM student_point_mastery m JOIN point_values v ON v.examid = m.examid AND v.pointid = m.pointid
    WHERE v.topid IS NOT NULL GROUP BY m.examid, m.classesid, m.studentid, m.studentname, v.topid
) a JOIN top_point_values t ON t.examid = a.examid AND t.pointid = a.topid

-- name: student_top_point_mastery_legacy
SELECT a.examid, a.classesid, a.studentid, a.studentname, a.topid AS pointid, t.pointname,
    a.s AS studentpointscore, t.pointscore, a.s / NULLIF(t.pointscore, 0) AS pointrate
FROM (
    SELECT m.examid, m.classesid, m.studentid, m.studentname, v.topid,
        sum(k.k * k.k * m.studentpointscore) AS s
    FROM student_point_mastery m JOIN point_values v ON v.examid = m.examid AND v.pointid = m.pointid
    JOIN point_k k ON k.examid = m.examid AND k.pointid = m.pointid
    WHERE v.topid IS NOT NULL GROUP BY m.examid, m.classesid, m.studentid, m.studentname, v.topid
) a JOIN top_point_values_legacy t ON t.examid = a.examid AND t.pointid = a.topid

-- name: problem_difficulty
SELECT examid, classesid, problemid, problemnumber, problemscore,
    CAST(round(CAST(m AS DECIMAL(38,9)), 2) AS DOUBLE) AS studentscorerate_avg,
    CASE WHEN CAST(m AS DECIMAL(38,9)) > 0.7 THEN 1 ELSE 0 END AS problemtag
FROM (
    SELECT examid, classesid, problemid, any_value(problemnumber) AS problemnumber,
        any_value(problemscore) AS problemscore, avg(problemrate) AS m
    FROM problem_rates GROUP BY examid, classesid, problemid
)

-- name: difficulty_profile
SELECT s.examid, s.classesid, s.studentid, s.problemtag, s.studentscore, c.studentscore_avg, c.studentscore_std
FROM (
    SELECT r.examid, r.classesid, r.studentid, d.problemtag, sum(r.studentscore) AS studentscore
    FROM problem_rates r JOIN problem_difficulty d
        ON d.examid = r.examid AND d.classesid = r.classesid AND d.problemid = r.problemid
    GROUP BY r.examid, r.classesid, r.studentid, d.problemtag
) s JOIN (
    SELECT examid, classesid, problemtag, sum(problemscore * studentscorerate_avg) AS studentscore_avg,
        stddev_pop(problemscore * studentscorerate_avg) AS studentscore_std
    FROM problem_difficulty GROUP BY examid, classesid, problemtag
) c ON c.examid = s.examid AND c.classesid = s.classesid AND c.problemtag = s.problemtag

-- name: syllabus_blueprint
SELECT x.examid, x.syllabusid, s.toppointname AS pointname, s.syllabusrate, x.examtotalscore
FROM exam_context x JOIN (SELECT DISTINCT * FROM syllabus_top_point) s ON s.syllabusid = x.syllabusid

-- name: forecast_score
SELECT r.examid, r.classesid, r.studentid,
    sum(coalesce(t.pointrate, 1) * b.syllabusrate * b.examtotalscore) AS gaokao_score
FROM class_roster r
JOIN syllabus_blueprint b ON b.examid = r.examid
LEFT JOIN student_top_point_mastery t
    ON t.examid = r.examid AND t.studentid = r.studentid AND t.pointname = b.pointname
GROUP BY r.examid, r.classesid, r.studentid

-- name: forecast_score_legacy
SELECT r.examid, r.classesid, r.studentid,
    sum(coalesce(t.pointrate, 1) * b.syllabusrate * b.examtotalscore) AS gaokao_score
FROM class_roster r
JOIN syllabus_blueprint b ON b.examid = r.examid
LEFT JOIN student_top_point_mastery_legacy t
    ON t.examid = r.examid AND t.studentid = r.studentid AND t.pointname = b.pointname
GROUP BY r.examid, r.classesid, r.studentid

-- name: band_membership
SELECT r.examid, r.classesid, r.studentid, i.totalscore, r.totalscore AS studenttotal
FROM class_roster r JOIN score_interval i ON i.interval_min <= r.totalscore AND r.totalscore <= i.interval_max

-- name: cohort_point_baseline
SELECT b.examid, b.classesid, b.totalscore, m.pointid, CAST(count(*) AS INTEGER) AS student,
    CASE WHEN count(*) > 1 THEN avg(m.pointrate) ELSE b.totalscore / 150 END AS pointrate_avg
FROM band_membership b JOIN student_point_mastery m ON m.examid = b.examid AND m.studentid = b.studentid
GROUP BY b.examid, b.classesid, b.totalscore, m.pointid

-- name: cohort_point_baseline_legacy
SELECT b.examid, b.classesid, b.totalscore, m.pointid, CAST(any_value(k.k) * count(*) AS INTEGER) AS student,
    CASE WHEN any_value(k.k) * count(*) > 1 THEN avg(m.pointrate) ELSE b.totalscore / 150 END AS pointrate_avg
FROM band_membership b JOIN student_point_mastery m ON m.examid = b.examid AND m.studentid = b.studentid
JOIN point_k k ON k.examid = m.examid AND k.pointid = m.pointid
GROUP BY b.examid, b.classesid, b.totalscore, m.pointid

-- name: cohort_type_baseline
SELECT b.examid, b.classesid, b.totalscore, m.questiontypeid, CAST(count(*) AS INTEGER) AS student,
    CASE WHEN count(*) > 1 THEN avg(m.questiontyperate) ELSE b.totalscore / 150 END AS questiontyperate_avg
FROM band_membership b JOIN student_type_mastery m ON m.examid = b.examid AND m.studentid = b.studentid
GROUP BY b.examid, b.classesid, b.totalscore, m.questiontypeid

-- name: cohort_type_baseline_legacy
SELECT b.examid, b.classesid, b.totalscore, m.questiontypeid,
    CAST(any_value(k.k) * count(*) AS INTEGER) AS student,
    CASE WHEN any_value(k.k) * count(*) > 1 THEN avg(m.questiontyperate) ELSE b.totalscore / 150 END
        AS questiontyperate_avg
FROM band_membership b JOIN student_type_mastery m ON m.examid = b.examid AND m.studentid = b.studentid
JOIN type_k k ON k.examid = m.examid AND k.questiontypeid = m.questiontypeid
GROUP BY b.examid, b.classesid, b.totalscore, m.questiontypeid

-- name: weak_points
SELECT * FROM (
    SELECT m.examid, m.classesid, m.studentid, m.studentname, c.totalscore, m.pointid, pc.pointname,
        m.pointrate AS studentpointrate, c.pointrate_avg AS scoreintervalpointrate,
        CAST(round(CAST(c.pointrate_avg - m.pointrate AS DECIMAL(38,9)), 2) AS DOUBLE) AS difference
    FROM student_point_mastery m
    JOIN class_roster r ON r.examid = m.examid AND r.studentid = m.studentid
    JOIN cohort_point_baseline c ON c.examid = m.examid AND c.classesid = m.classesid
        AND c.pointid = m.pointid AND CAST(c.totalscore AS DOUBLE) = r.totalscore
    JOIN point_catalog pc ON pc.examid = m.examid AND pc.pointid = m.pointid
    WHERE CAST(m.pointrate AS DECIMAL(38,9)) < CAST(c.pointrate_avg AS DECIMAL(38,9))
) WHERE difference > 0.039

-- name: weak_points_floor_total
SELECT * FROM (
    SELECT m.examid, m.classesid, m.studentid, m.studentname, c.totalscore, m.pointid, pc.pointname,
        m.pointrate AS studentpointrate, c.pointrate_avg AS scoreintervalpointrate,
        CAST(round(CAST(c.pointrate_avg - m.pointrate AS DECIMAL(38,9)), 2) AS DOUBLE) AS difference
    FROM student_point_mastery m
    JOIN class_roster r ON r.examid = m.examid AND r.studentid = m.studentid
    JOIN cohort_point_baseline c ON c.examid = m.examid AND c.classesid = m.classesid
        AND c.pointid = m.pointid AND CAST(c.totalscore AS DOUBLE) = floor(r.totalscore)
    JOIN point_catalog pc ON pc.examid = m.examid AND pc.pointid = m.pointid
    WHERE CAST(m.pointrate AS DECIMAL(38,9)) < CAST(c.pointrate_avg AS DECIMAL(38,9))
) WHERE difference > 0.039

-- name: weak_points_legacy
SELECT * FROM (
    SELECT m.examid, m.classesid, m.studentid, m.studentname, c.totalscore, m.pointid, pc.pointname,
        m.pointrate AS studentpointrate, c.pointrate_avg AS scoreintervalpointrate,
        CAST(round(CAST(c.pointrate_avg - m.pointrate AS DECIMAL(38,9)), 2) AS DOUBLE) AS difference
    FROM student_point_mastery m
    JOIN class_roster r ON r.examid = m.examid AND r.studentid = m.studentid
    JOIN cohort_point_baseline_legacy c ON c.examid = m.examid AND c.classesid = m.classesid
        AND c.pointid = m.pointid AND CAST(c.totalscore AS DOUBLE) = r.totalscore
    JOIN point_catalog pc ON pc.examid = m.examid AND pc.pointid = m.pointid
    WHERE CAST(m.pointrate AS DECIMAL(38,9)) < CAST(c.pointrate_avg AS DECIMAL(38,9))
) WHERE difference > 0.039

-- name: weak_types
SELECT m.examid, m.classesid, m.studentid, m.studentname, c.totalscore, m.questiontypeid, tc.questiontypename,
    m.questiontyperate AS studentquestiontyperate, c.questiontyperate_avg AS scoreintervalquestiontyperate,
    CAST(round(CAST(c.questiontyperate_avg - m.questiontyperate AS DECIMAL(38,9)), 2) AS DOUBLE) AS difference
FROM student_type_mastery m
JOIN class_roster r ON r.examid = m.examid AND r.studentid = m.studentid
JOIN cohort_type_baseline c ON c.examid = m.examid AND c.classesid = m.classesid
    AND c.questiontypeid = m.questiontypeid AND CAST(c.totalscore AS DOUBLE) = r.totalscore
JOIN type_catalog_tested tc ON tc.examid = m.examid AND tc.questiontypeid = m.questiontypeid
WHERE CAST(m.questiontyperate AS DECIMAL(38,9)) < CAST(c.questiontyperate_avg AS DECIMAL(38,9))

-- name: weak_types_legacy
SELECT m.examid, m.classesid, m.studentid, m.studentname, c.totalscore, m.questiontypeid, tc.questiontypename,
    m.questiontyperate AS studentquestiontyperate, c.questiontyperate_avg AS scoreintervalquestiontyperate,
    CAST(round(CAST(c.questiontyperate_avg - m.questiontyperate AS DECIMAL(38,9)), 2) AS DOUBLE) AS difference
FROM student_type_mastery m
JOIN class_roster r ON r.examid = m.examid AND r.studentid = m.studentid
JOIN cohort_type_baseline_legacy c ON c.examid = m.examid AND c.classesid = m.classesid
    AND c.questiontypeid = m.questiontypeid AND CAST(c.totalscore AS DOUBLE) = r.totalscore
JOIN type_catalog_tested tc ON tc.examid = m.examid AND tc.questiontypeid = m.questiontypeid
WHERE CAST(m.questiontyperate AS DECIMAL(38,9)) < CAST(c.questiontyperate_avg AS DECIMAL(38,9))

-- name: study_plan_base
SELECT w.*,
    CAST(round(CAST((
        (sb * sb * sb / 3 - sb * sb / 2 + sb / 4) - (ss * ss * ss / 3 - ss * ss / 2 + ss / 4)
    ) * 12 * pc.classhour * 2 AS DECIMAL(38,9)), 0) AS DOUBLE) / 2 + 0.5 AS t_value,
    w.difference * v.pointscore AS differencescore,
    pc.frequency
FROM (SELECT *, scoreintervalpointrate AS sb, studentpointrate AS ss FROM weak_points) w
JOIN point_catalog pc ON pc.examid = w.examid AND pc.pointid = w.pointid
JOIN point_values v ON v.examid = w.examid AND v.pointid = w.pointid

-- name: study_plan
SELECT examid, classesid, studentid, studentname, totalscore, pointid, pointname, studentpointrate,
    scoreintervalpointrate, difference, t_value, differencescore, frequency, priority,
    CAST(row_number() OVER (PARTITION BY examid, studentid ORDER BY round(priority, 9) DESC NULLS LAST, pointid) AS INTEGER) AS rank
FROM (SELECT *, differencescore * frequency / NULLIF(t_value, 0) AS priority FROM study_plan_base)

-- name: type_priorities
SELECT *, CAST(row_number() OVER (PARTITION BY examid, studentid ORDER BY round(priority, 9) DESC NULLS LAST, questiontypeid) AS INTEGER) AS rank
FROM (
    SELECT w.*, w.difference * v.questiontypescore AS differencescore, tc.frequency,
        w.difference * v.questiontypescore * tc.frequency AS priority
    FROM weak_types w
    JOIN type_catalog_tested tc ON tc.examid = w.examid AND tc.questiontypeid = w.questiontypeid
    JOIN type_values v ON v.examid = w.examid AND v.questiontypeid = w.questiontypeid
)

-- name: forecast_ceiling
SELECT g.examid, g.classesid, g.studentid, g.topid,
    f.gaokao_score + (g.gap / NULLIF(t.pointscore, 0)) * b.syllabusrate * b.examtotalscore AS gaokao_promote_score
FROM (
    SELECT p.examid, p.classesid, p.studentid, v.topid, sum(p.difference * v.pointscore) AS gap
    FROM study_plan p JOIN point_values v ON v.examid = p.examid AND v.pointid = p.pointid
    WHERE v.topid IS NOT NULL GROUP BY p.examid, p.classesid, p.studentid, v.topid
) g
JOIN top_point_values t ON t.examid = g.examid AND t.pointid = g.topid
JOIN syllabus_blueprint b ON b.examid = g.examid AND b.pointname = t.pointname
JOIN forecast_score f ON f.examid = g.examid AND f.studentid = g.studentid

-- name: forecast_ceiling_legacy
SELECT g.examid, g.classesid, g.studentid, g.topid,
    f.gaokao_score + (g.gap / NULLIF(t.pointscore, 0)) * b.syllabusrate * b.examtotalscore AS gaokao_promote_score
FROM (
    SELECT p.examid, p.classesid, p.studentid, v.topid, sum(k.k * k.k * k.k * p.difference * v.pointscore) AS gap
    FROM weak_points_legacy p JOIN point_values v ON v.examid = p.examid AND v.pointid = p.pointid
    JOIN point_k k ON k.examid = p.examid AND k.pointid = p.pointid
    WHERE v.topid IS NOT NULL GROUP BY p.examid, p.classesid, p.studentid, v.topid
) g
JOIN top_point_values_legacy t ON t.examid = g.examid AND t.pointid = g.topid
JOIN syllabus_blueprint b ON b.examid = g.examid AND b.pointname = t.pointname
JOIN forecast_score_legacy f ON f.examid = g.examid AND f.studentid = g.studentid

-- name: forecast_ceiling_per_student
SELECT c.examid, c.classesid, c.studentid, f.gaokao_score,
    f.gaokao_score + sum(c.gaokao_promote_score - f.gaokao_score) AS gaokao_promote_score
FROM forecast_ceiling c JOIN forecast_score f ON f.examid = c.examid AND f.studentid = c.studentid
GROUP BY c.examid, c.classesid, c.studentid, f.gaokao_score

-- name: report_study_plan
SELECT md5(concat_ws(chr(31), 'report_study_plan', coalesce('v' || examid, 'n'), coalesce('v' || studentid, 'n'), coalesce('v' || pointid, 'n'))) AS id, examid, studentid, pointid,
    CAST(trunc(CAST((scoreintervalpointrate - studentpointrate) * 100 AS DECIMAL(38,9))) AS INTEGER) AS gap_pct,
    t_value,
    CAST(trunc(CAST(studentpointrate * 100 AS DECIMAL(38,9))) AS INTEGER) AS studentpointrate_pct,
    CAST(trunc(CAST(scoreintervalpointrate * 100 AS DECIMAL(38,9))) AS INTEGER) AS scoreintervalpointrate_pct,
    1 AS status
FROM study_plan

-- name: report_type_recommendations
SELECT md5(concat_ws(chr(31), 'report_type_recommendations', coalesce('v' || examid, 'n'), coalesce('v' || studentid, 'n'), coalesce('v' || questiontypeid, 'n'))) AS id, examid, studentid, questiontypeid,
    CAST(trunc(CAST(studentquestiontyperate * 100 AS DECIMAL(38,9))) AS INTEGER) AS studentquestiontyperate_pct,
    strftime(TIMESTAMP '2026-01-01 00:00:00', '%Y-%m-%d %H:%M:%S') AS createtime
FROM type_priorities

-- name: report_student_summary
SELECT md5(concat_ws(chr(31), 'report_student_summary', coalesce('v' || examid, 'n'), coalesce('v' || studentid, 'n'))) AS id, studentid, examid, totalscore, classrank,
    classrank AS classrank_2
FROM class_roster

-- name: report_tested_topics
SELECT md5(concat_ws(chr(31), 'report_tested_topics', coalesce('v' || examid, 'n'), coalesce('v' || schoolid, 'n'), coalesce('v' || topid, 'n'))) AS id, examid, schoolid, topid FROM (
    SELECT DISTINCT c.examid, c.schoolid, v.topid
    FROM class_context c JOIN point_values v ON v.examid = c.examid
    WHERE c.schoolid IS NOT NULL AND v.topid IS NOT NULL
)

-- name: report_class_spread
SELECT md5(concat_ws(chr(31), 'report_class_spread', coalesce('v' || r.examid, 'n'), coalesce('v' || r.classesid, 'n'))) AS id, r.examid,
    (SELECT max(c.schoolid) FROM class_context c WHERE c.examid = r.examid AND c.classesid = r.classesid) AS schoolid,
    r.classesid, stddev_pop(r.totalscore) AS std
FROM class_roster r GROUP BY r.examid, r.classesid

-- name: report_exam_question_rates
SELECT md5(concat_ws(chr(31), 'report_exam_question_rates', coalesce('v' || examid, 'n'), coalesce('v' || problemid, 'n'))) AS id, examid, problemid,
    CAST(round(CAST(avg(problemrate) AS DECIMAL(38,9)), 2) * 100 AS DOUBLE) AS scorerate
FROM problem_rates GROUP BY examid, problemid

-- name: report_class_question_rates
SELECT md5(concat_ws(chr(31), 'report_class_question_rates', coalesce('v' || examid, 'n'), coalesce('v' || classesid, 'n'), coalesce('v' || problemid, 'n'))) AS id, examid, classesid, problemid,
    CAST(CAST(studentscorerate_avg AS DECIMAL(38,9)) * 100 AS DOUBLE) AS studentscorerate_avg
FROM problem_difficulty

-- name: report_exam_topic_rates
SELECT md5(concat_ws(chr(31), 'report_exam_topic_rates', coalesce('v' || a.examid, 'n'), coalesce('v' || a.topid, 'n'))) AS id, a.examid, a.topid AS pointid,
    CAST(trunc(CAST(a.s / NULLIF(t.pointscore, 0) * 100 AS DECIMAL(38,9))) AS INTEGER) AS pointrate_pct
FROM (
    SELECT m.examid, v.topid, sum(m.mean) AS s
    FROM (
        SELECT examid, pointid, avg(studentpointscore) AS mean FROM student_point_mastery GROUP BY examid, pointid
    ) m JOIN point_values v ON v.examid = m.examid AND v.pointid = m.pointid
    WHERE v.topid IS NOT NULL GROUP BY m.examid, v.topid
) a JOIN top_point_values t ON t.examid = a.examid AND t.pointid = a.topid

-- name: report_student_question_rates
SELECT md5(concat_ws(chr(31), 'report_student_question_rates', coalesce('v' || examid, 'n'), coalesce('v' || studentid, 'n'), coalesce('v' || problemid, 'n'))) AS id, examid, studentid, problemid, studentscore,
    problemrate * 100 AS scorerate
FROM problem_rates

-- name: report_student_point_rates
SELECT md5(concat_ws(chr(31), 'report_student_point_rates', coalesce('v' || examid, 'n'), coalesce('v' || studentid, 'n'), coalesce('v' || pointid, 'n'))) AS id, examid, studentid, pointid, pointrate * 100 AS pointrate
FROM student_point_mastery

-- name: report_student_type_rates
SELECT md5(concat_ws(chr(31), 'report_student_type_rates', coalesce('v' || examid, 'n'), coalesce('v' || studentid, 'n'), coalesce('v' || questiontypeid, 'n'))) AS id, examid, studentid, questiontypeid,
    questiontyperate * 100 AS questiontyperate
FROM student_type_mastery

-- name: report_knowledge_map
SELECT md5(concat_ws(chr(31), 'report_knowledge_map', coalesce('v' || p.examid, 'n'), coalesce('v' || p.studentid, 'n'), coalesce('v' || p.pointid, 'n'))) AS id, p.examid, p.studentid, p.pointid,
    CAST(trunc(CAST(p.studentpointrate * 100 AS DECIMAL(38,9))) AS INTEGER) AS studentpointrate,
    pc.parentid, pc.topid
FROM study_plan p JOIN point_catalog pc ON pc.examid = p.examid AND pc.pointid = p.pointid

-- name: exam_setup_issues
WITH asked AS (
    SELECT q.id AS questionid, q.examid, q.score, e.syllabusid FROM exam_question q JOIN exam e ON e.id = q.examid
)
SELECT id AS examid, 'paper_total' AS issue, id AS item FROM exam e
WHERE examtotalscore IS NULL OR round(examtotalscore, 9) <> round((SELECT coalesce(sum(score), 0) FROM asked a WHERE a.examid = e.id), 9)
UNION SELECT examid, 'zero_marks', questionid FROM asked WHERE score = 0
UNION SELECT examid, 'no_point', questionid FROM asked WHERE questionid NOT IN (SELECT examquestionid FROM exam_question_point)
UNION SELECT examid, 'no_type', questionid FROM asked WHERE questionid NOT IN (SELECT examquestionid FROM exam_questiontype)
UNION SELECT a.examid, 'unknown_point', l.pointid FROM asked a JOIN exam_question_point l ON l.examquestionid = a.questionid
WHERE NOT EXISTS (SELECT 1 FROM syllabus_points s WHERE s.syllabusid = a.syllabusid AND s.pointid = l.pointid)
UNION SELECT a.examid, 'unknown_type', l.questiontypeid FROM asked a JOIN exam_questiontype l ON l.examquestionid = a.questionid
WHERE NOT EXISTS (SELECT 1 FROM questiontype_analysis t WHERE t.id = l.questiontypeid)
UNION SELECT e.id, 'unmatched_topic', t.toppointname FROM exam e JOIN syllabus_top_point t ON t.syllabusid = e.syllabusid
WHERE NOT EXISTS (SELECT 1 FROM syllabus_points s WHERE s.syllabusid = e.syllabusid AND s.pointname = t.toppointname)

-- name: question_discrimination
SELECT examid, problemid, problemnumber, count(*) AS students,
    CASE WHEN min(x) < max(x) AND min(round(y, 6)) < max(round(y, 6)) THEN round(corr(x, y), 6) END AS discrimination
FROM (
    SELECT p.*, coalesce(r.studentscore, 0) AS x, c.totalscore - coalesce(r.studentscore, 0) AS y
    FROM exam_papers p JOIN class_roster c ON c.examid = p.examid
    LEFT JOIN problem_rates r ON r.problemid = p.problemid AND r.examid = p.examid AND r.studentid = c.studentid
    WHERE p.problemid IN (SELECT problemid FROM problem_rates)
) GROUP BY examid, problemid, problemnumber

-- name: published_roster
SELECT *, CAST(count(*) OVER (PARTITION BY examid, classesid ORDER BY totalscore DESC
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS classrank
FROM (
    SELECT c.examid, c.studentid, s.classesid, sum(c.studentscore) AS totalscore
    FROM (
        SELECT *, row_number() OVER (PARTITION BY examid, studentid, problemnumber ORDER BY loadedat DESC) AS rn
        FROM problem_scores WHERE loadedat <= '2026-01-01 00:00:00'
    ) c JOIN student s ON s.studentid = c.studentid AND s.classesid IS NOT NULL
    WHERE rn = 1 AND c.studentscore IS NOT NULL
    GROUP BY c.examid, c.studentid, s.classesid
)

-- name: result_changes
SELECT o.examid, o.classesid, o.studentid, o.totalscore AS oldtotalscore, o.classrank AS oldclassrank,
    n.totalscore AS newtotalscore, n.classrank AS newclassrank
FROM published_roster o LEFT JOIN class_roster n ON n.examid = o.examid AND n.studentid = o.studentid
WHERE round(o.totalscore, 9) IS DISTINCT FROM round(n.totalscore, 9) OR o.classrank IS DISTINCT FROM n.classrank

-- name: point_subtree_mastery
WITH RECURSIVE reach AS (
    SELECT DISTINCT syllabusid, pointid, pointid AS above FROM syllabus_points
    UNION
    SELECT r.syllabusid, r.pointid, s.parentid FROM reach r
    JOIN syllabus_points s ON s.syllabusid = r.syllabusid AND s.pointid = r.above
    WHERE EXISTS (SELECT 1 FROM syllabus_points t WHERE t.syllabusid = s.syllabusid AND t.pointid = s.parentid)
), placed AS (
    SELECT x.examid, r.* FROM exam_context x JOIN reach r ON r.syllabusid = x.syllabusid
), worth AS (
    SELECT v.examid, p.above, sum(v.pointscore) AS pointscore
    FROM point_values v JOIN placed p ON p.examid = v.examid AND p.pointid = v.pointid GROUP BY v.examid, p.above
)
SELECT m.examid, m.classesid, m.studentid, p.above AS pointid,
    (SELECT max(s.pointname) FROM syllabus_points s WHERE s.syllabusid = p.syllabusid AND s.pointid = p.above) AS pointname,
    sum(m.studentpointscore) AS studentpointscore, w.pointscore, sum(m.studentpointscore) / NULLIF(w.pointscore, 0) AS pointrate
FROM student_point_mastery m JOIN placed p ON p.examid = m.examid AND p.pointid = m.pointid
JOIN worth w ON w.examid = m.examid AND w.above = p.above
GROUP BY m.examid, m.classesid, m.studentid, p.syllabusid, p.above, w.pointscore

-- name: knowledge_tracing
WITH RECURSIVE seen AS (
    SELECT m.studentid, e.syllabusid, m.pointid, m.examid, CAST(m.pointrate AS DECIMAL(38,9)) > 0.7 AS shown,
        row_number() OVER (PARTITION BY m.studentid, e.syllabusid, m.pointid ORDER BY e.examdate, m.examid) AS nth
    FROM student_point_mastery m JOIN exam e ON e.id = m.examid WHERE m.pointrate IS NOT NULL
), traced AS (
    SELECT studentid, syllabusid, pointid, examid, nth, CASE WHEN shown THEN 0.45 / 0.55 ELSE 0.05 / 0.45 END::DOUBLE AS p FROM seen WHERE nth = 1
    UNION ALL
    SELECT s.studentid, s.syllabusid, s.pointid, s.examid, s.nth,
        CASE WHEN s.shown THEN 0.9 * (t.p + 0.1 * (1 - t.p)) / (0.9 * (t.p + 0.1 * (1 - t.p)) + 0.2 * (1 - t.p - 0.1 * (1 - t.p)))
        ELSE 0.1 * (t.p + 0.1 * (1 - t.p)) / (0.1 * (t.p + 0.1 * (1 - t.p)) + 0.8 * (1 - t.p - 0.1 * (1 - t.p))) END
    FROM traced t JOIN seen s ON s.studentid = t.studentid AND s.syllabusid = t.syllabusid AND s.pointid = t.pointid AND s.nth = t.nth + 1
)
SELECT studentid, syllabusid, pointid, max(nth) AS exams, arg_max(examid, nth) AS lastexamid, arg_max(p, nth) AS known
FROM traced GROUP BY studentid, syllabusid, pointid

-- name: exam_equating
WITH both_sat AS (
    SELECT a.examid, b.examid AS otherexamid, round(a.totalscore, 9) AS x, round(b.totalscore, 9) AS y,
        count(*) OVER (PARTITION BY a.examid, b.examid) AS students
    FROM class_roster a JOIN exam e ON e.id = a.examid
    JOIN class_roster b ON b.studentid = a.studentid AND b.examid <> a.examid JOIN exam f ON f.id = b.examid AND f.syllabusid = e.syllabusid
), sorted AS (
    SELECT examid, otherexamid, list(y ORDER BY y) AS ys FROM both_sat WHERE students >= 30 GROUP BY examid, otherexamid
), places AS (
    SELECT examid, otherexamid, x, students, max(place) AS place FROM (
        SELECT *, count(*) OVER (PARTITION BY examid, otherexamid ORDER BY x) AS place FROM both_sat WHERE students >= 30
    ) GROUP BY examid, otherexamid, x, students
)
SELECT p.examid, p.otherexamid, p.x AS totalscore, p.students, s.ys[p.place] AS equivalent
FROM places p JOIN sorted s ON s.examid = p.examid AND s.otherexamid = p.otherexamid

-- name: point_prerequisites
WITH known AS (
    SELECT e.syllabusid, m.studentid, m.pointid, max(CASE WHEN w.pointid IS NULL THEN 0 ELSE 1 END) AS weak
    FROM student_point_mastery m JOIN exam e ON e.id = m.examid
    LEFT JOIN weak_points w ON w.examid = m.examid AND w.studentid = m.studentid AND w.pointid = m.pointid
    GROUP BY e.syllabusid, m.studentid, m.pointid
)
SELECT a.syllabusid, a.pointid, b.pointid AS otherpointid, count(*) AS students, CAST(sum(a.weak) AS BIGINT) AS weakstudents,
    CAST(sum(a.weak * b.weak) AS BIGINT) AS bothweak, sum(a.weak * b.weak) / sum(a.weak) AS share, avg(b.weak) AS usualshare
FROM known a JOIN known b ON b.syllabusid = a.syllabusid AND b.studentid = a.studentid AND b.pointid <> a.pointid
GROUP BY a.syllabusid, a.pointid, b.pointid HAVING sum(a.weak) > 0

-- name: answer_copying
WITH lost AS (
    SELECT DISTINCT examid, studentid, problemnumber, studentscore FROM problem_rates WHERE studentscore < problemscore
), sizes AS (
    SELECT examid, studentid, count(*) AS n FROM lost GROUP BY examid, studentid
), both_lost AS (
    SELECT a.examid, a.studentid, b.studentid AS otherstudentid, count(*) AS shared
    FROM lost a JOIN lost b ON b.examid = a.examid AND b.problemnumber = a.problemnumber AND b.studentscore = a.studentscore AND a.studentid < b.studentid
    GROUP BY a.examid, a.studentid, b.studentid
)
SELECT p.examid, p.studentid, p.otherstudentid, p.shared, p.shared / (x.n + y.n - p.shared) AS similarity, r.classesid = s.classesid AS sameclass
FROM both_lost p JOIN sizes x ON x.examid = p.examid AND x.studentid = p.studentid
JOIN sizes y ON y.examid = p.examid AND y.studentid = p.otherstudentid
JOIN class_roster r ON r.examid = p.examid AND r.studentid = p.studentid
JOIN class_roster s ON s.examid = p.examid AND s.studentid = p.otherstudentid
WHERE p.shared >= 5 AND p.shared * 2 >= x.n + y.n - p.shared
