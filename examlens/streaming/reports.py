"""Published reports kept current while score rows and re-marks arrive.

Every micro-batch first stores its cells as the cell stream does, then redoes
the twelve report tables for the exams whose current cells it has changed.
What a batch has changed is judged against the batches before it alone, so one
that is done again after a stop publishes the same exams again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlens.operators.cells import CELL_KEY, clean_score_cells, current_cells
from examlens.plans import run as runs
from examlens.plans.analysis import ExamAnalysis
from examlens.session import materialized
from examlens.sources.tables import SCHEMAS, ExamTables
from examlens.streaming import ingest


def changed_exams(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """Ids of the exams in which ``arrived`` has a newer row for a cell than ``before``."""
    known = before.groupBy(*CELL_KEY).agg(F.max("loadedat").alias("known"))
    newer = current_cells(arrived).join(known, CELL_KEY, "left").where("known is null or loadedat > known")
    return newer.select("examid").distinct()


def start_report_stream(tables: ExamTables, landing_dir: str, table_dir: str, reports_dir: str, checkpoint_dir: str,
                        files_per_batch: int = 1, merge_every: int = 16, available_now: bool = True,
                        **params) -> StreamingQuery:
    """Stream score-row files into the cells at ``table_dir`` and the reports at ``reports_dir``.

    The other tables are read as they stand when a batch runs; ``params`` go to
    the analysis. Reports of exams that no batch touches stay as written, and
    an exam left without scores loses its rows. Intermediate tables are removed
    when the application ends, so prefer regular runs with ``available_now``
    to one that never ends. ``table_dir`` and ``checkpoint_dir`` belong together.
    """
    if merge_every < 2:
        raise ValueError("merge_every must be at least 2")
    spark = tables.spark
    source = spark.readStream.schema(SCHEMAS["problem_scores"]).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.store_batch(spark, batch, batch_id, table_dir, merge_every)
        arrived = ingest.stored_cells(spark, table_dir, batch_id, until=batch_id + 1)
        touched = materialized(arrived.select("examid").distinct(), "touched-exams")
        before = ingest.cells_of(touched, ingest.stored_cells(spark, table_dir, until=batch_id))
        exams = materialized(changed_exams(before, arrived), "changed-exams")
        if exams.isEmpty():
            return
        cells = clean_score_cells(ingest.cells_of(exams, ingest.stored_cells(spark, table_dir)))
        runs.publish_reports(ExamAnalysis(tables, cells=materialized(cells, "changed-cells"), **params), reports_dir, exams)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def published_students(tables: ExamTables, reports_dir: str) -> DataFrame:
    """Per exam and student, from the published reports: total, class rank, weak points and hours of study they need."""
    read = tables.spark.read
    students = read.schema("examid string, studentid string, totalscore double, classrank int").parquet(f"{reports_dir}/report_student_summary")
    plans = read.schema("examid string, studentid string, t_value double").parquet(f"{reports_dir}/report_study_plan")
    needs = plans.groupBy("examid", "studentid").agg(F.count("*").alias("weakpoints"), F.sum("t_value").alias("studyhours"))
    return students.join(needs, ["examid", "studentid"], "left").select(
        "examid", "studentid", "totalscore", "classrank",
        F.coalesce("weakpoints", F.lit(0).cast("long")).alias("weakpoints"), F.coalesce("studyhours", F.lit(0.0)).alias("studyhours"))
