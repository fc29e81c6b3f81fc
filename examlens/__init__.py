"""examlens: exam analytics on Spark.

From per-question score rows (or raw score-sheet CSV lines), exam papers, a
knowledge-point syllabus and a question-type catalog, examlens computes class
ranks, mastery of each knowledge point and question type, gaps against
classmates with similar totals, prioritised study plans, question difficulty,
entrance-exam forecasts and publishable report tables, for any number of
exams and classes in one Spark job.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; :class:`examlens.plans.analysis.ExamAnalysis` wires
them into one lazy plan and :mod:`examlens.plans.jobs` exposes one
``(spark, tables_dir)`` entry per result.
"""

__version__ = "0.1.0"
