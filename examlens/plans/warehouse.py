"""The analysis as catalog tables with declared schemas and column comments.

Tables are marked as this module's own by their description. Storing the
analysis again replaces them and drops those it no longer writes; a table or
view with another description is never touched.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from examlens.plans.analysis import ExamAnalysis

DESCRIPTION = "Written by the exam analysis; replaced when it runs again"
TABLES = (
    "clean_score_cells", "score_cell_rejects", "exam_context", "class_context", "class_roster", "target_scores",
    "exam_papers", "problem_rates", "point_weights", "point_catalog", "point_values", "top_point_values",
    "class_top_point_rates", "type_weights", "type_catalog_tested", "type_values", "student_point_mastery",
    "student_type_mastery", "cohort_point_baseline", "weak_points", "study_plan", "cohort_type_baseline", "weak_types",
    "type_priorities", "problem_difficulty", "difficulty_profile", "student_top_point_mastery", "syllabus_blueprint",
    "forecast_score", "forecast_ceiling",
)
# What a column means, whichever table holds it.
COMMENTS = {
    "classesid": "class", "classhour": "teaching hours of the point", "classrank": "place in class; ties share the worst",
    "difference": "how far the student's rate is below the cohort's", "differencescore": "marks at stake",
    "examid": "exam", "examtotalscore": "marks on the paper", "frequency": "weight of how often exams ask it",
    "gaokao_promote_score": "forecast entrance-exam score with the topic's gaps closed",
    "gaokao_score": "forecast entrance-exam score", "loadedat": "when the score's file was loaded", "parentid": "parent in the catalog",
    "pointid": "knowledge point", "pointname": "name of the knowledge point", "pointrate": "marks earned on the point / marks available",
    "pointrate_avg": "mean rate of the cohort", "pointscore": "marks the point is worth on the paper",
    "priority": "marks at stake weighted by frequency and hours", "problemid": "question", "problemnumber": "number of the question on the paper",
    "problemrate": "marks earned on the question / marks available", "problemscore": "marks of the question",
    "problemtag": "1 easy, 0 hard", "proportion": "share of the question's marks", "questiontypeid": "question type",
    "questiontypename": "name of the question type", "questiontyperate": "marks earned on the type / marks available",
    "questiontyperate_avg": "mean rate of the cohort", "questiontypescore": "marks the type is worth on the paper",
    "rank": "place in the student's list, 1 first", "reason": "first check that the cell fails", "schoolid": "school",
    "scoreintervalpointrate": "mean rate of classmates with a similar total",
    "scoreintervalquestiontyperate": "mean rate of classmates with a similar total", "student": "students in the cohort",
    "studentid": "student", "studentname": "name as written in the score files", "studentpointrate": "the student's rate on the point",
    "studentpointscore": "marks earned on the point", "studentquestiontyperate": "the student's rate on the type",
    "studentquestiontypescore": "marks earned on the type", "studentscore": "marks earned",
    "studentscore_avg": "marks expected from the class's mean rates", "studentscore_std": "spread of expected marks over the questions",
    "studentscorerate_avg": "mean rate of the class", "syllabusid": "syllabus", "syllabusrate": "share of the entrance exam",
    "t_value": "estimated hours of study", "targetscore": "next total to aim for", "topid": "top-level topic",
    "totalscore": "total marks, or the score band they fall in",
}


def own_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the tables in ``database`` that this module wrote."""
    listed = spark.catalog.listTables(database)
    return sorted(t.name for t in listed if not t.isTemporary and t.description == DESCRIPTION)


def _full_name(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def store(analysis: ExamAnalysis, database: str, folder: str | None = None, names: tuple[str, ...] = TABLES,
          parallel: int = 8) -> DataFrame:
    """Store the results ``names`` in ``database``; return the catalog's description of every column.

    Columns: tablename, position, columnname, columntype, columncomment, rows.
    Files lie under ``folder``, or where the catalog keeps its tables if none
    is given. A name that another table of the database already has is an error.
    """
    spark = analysis.t.spark
    own = own_tables(spark, database)
    taken = [n for n in names if n not in own and spark.catalog.tableExists(_full_name(database, n))]
    if taken:
        raise ValueError(f"database {database} has other tables named {', '.join(taken)}")
    for name in own:
        spark.sql(f"DROP TABLE IF EXISTS {_full_name(database, name)}")

    def write(name: str) -> list[tuple]:
        df, table = analysis.output(name), _full_name(database, name)
        schema = T.StructType([T.StructField(f.name, f.dataType, True, {"comment": COMMENTS[f.name]}) for f in df.schema])
        place = {"path": f"{folder}/{name}"} if folder else {}
        spark.catalog.createTable(table, source="parquet", schema=schema, description=DESCRIPTION, **place)
        df.to(schema).write.insertInto(table, overwrite=True)
        analysis.__dict__[name] = spark.table(table)  # later results read the stored rows
        rows = spark.table(table).count()
        return [(name, i, c.name, c.dataType, c.description, rows) for i, c in enumerate(spark.catalog.listColumns(table), 1)]

    with ThreadPoolExecutor(parallel) as pool:
        described = [row for rows in pool.map(write, names) for row in rows]
    return spark.createDataFrame(
        described, "tablename string, position int, columnname string, columntype string, columncomment string, rows bigint")


def drop(spark: SparkSession, database: str) -> DataFrame:
    """Drop every table in ``database`` that this module wrote; (tablename, dropped) for each."""
    names = own_tables(spark, database)
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS {_full_name(database, name)}")
    return spark.createDataFrame(
        [(n, not spark.catalog.tableExists(_full_name(database, n))) for n in names], "tablename string, dropped boolean")
