"""Structured Streaming jobs: score sheets and score rows as they arrive.

Both jobs read a folder that files land in (``readStream`` file source, one
micro-batch per few files) and handle each micro-batch with ``foreachBatch``.
Progress is recorded in the query's checkpoint folder, so a stopped job
resumes where it stopped. Every write a batch makes is keyed by the batch id
or merged idempotently, so a batch replayed after a crash leaves the same
result: no lost and no repeated rows.

* :func:`start_sheet_stream` parses each arriving score-sheet file on its own
  (ranks are per file) and appends its long rows and rejected lines.
* :func:`start_cell_upsert_stream` keeps one current row per score cell:
  a row replaces an earlier one only if its ``loadedat`` is greater, and a
  newer blank row blanks the cell. Every batch writes its newest cells to a
  folder of its own and no written folder is ever changed in place, so a stop
  at any moment loses nothing. Blank cells stay in those folders, so that an
  older row arriving later cannot bring a cell back;
  :func:`current_cell_table` reads the newest row of every cell and shows the
  non-blank ones. Within a folder cells lie in groups of exams, so that
  :func:`cells_of` reads a few exams without opening the files of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from examlens.operators.cells import clean_score_cells, current_cells
from examlens.sources import sheets, storage
from examlens.sources.tables import SCHEMAS

CELLS = "examid string, studentid string, problemnumber int, studentname string, studentscore double, loadedat timestamp, examgroup int"
# Groups that exams are dealt to by their id.
EXAM_GROUPS = 256


# ----- score sheets ------------------------------------------------------------
def start_sheet_stream(spark: SparkSession, landing_dir: str, out_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, files_per_batch: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Stream sheet-line files (each holding whole sheets) into long score rows.

    Each batch writes ``out_dir/batch=<id>`` and ``quarantine_dir/batch=<id>``
    with overwrite, so replaying a batch replaces its own output only.
    """
    source = (
        spark.readStream.schema(SCHEMAS["sheet_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sheets.score_sheet_long(batch).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        sheets.sheet_line_rejects(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def sheet_stream_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The long rows the sheet stream has written, each once."""
    rows = spark.read.parquet(out_dir).select(*sheets.SHEET_LONG_COLUMNS)
    return rows.dropDuplicates(["sheetname", "lineno", "problemnumber"])


def sheet_stream_rejects(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The rejected lines the sheet stream has quarantined, each once."""
    rows = spark.read.parquet(quarantine_dir).select("sheetname", "lineno", "line", "reason")
    return rows.dropDuplicates(["sheetname", "lineno"])


# ----- score cells ---------------------------------------------------------------
def stored_cells(spark: SparkSession, table_dir: str, first: int = 0, below: float = float("inf"),
                 until: float = float("inf")) -> DataFrame:
    """Cells written by the batches from ``first`` on and before ``until``, from as few folders as cover them.

    Folders are named for the first and last batch they hold; only those of
    fewer than ``below`` batches are read. Unfinished ones are passed over:
    what they would hold still lies in smaller folders.
    """
    spans = [tuple(int(x) for x in name.partition("=")[2].split("-")) for name in storage.finished_tables(spark, table_dir)]
    paths, covered_from = [], float("inf")
    for start, end in sorted((s for s in spans if s[0] >= first and s[1] < until and s[1] - s[0] + 1 < below), key=lambda s: (-s[1], s[0])):
        if end < covered_from:
            paths.append(_cell_folder(table_dir, start, end))
            covered_from = start
    if not paths:
        return spark.createDataFrame([], CELLS)
    return spark.read.schema(CELLS).option("basePath", table_dir).parquet(*paths).drop("batches")


def _cell_folder(table_dir: str, first: int, last: int) -> str:
    return f"{table_dir}/batches={first}-{last}"


def _write_cells(cells: DataFrame, path: str) -> None:
    grouped = current_cells(cells).withColumn("examgroup", F.pmod(F.hash("examid"), F.lit(EXAM_GROUPS)))
    # the whole folder is replaced, and marked as finished, which a dynamic overwrite doesn't do
    grouped.hint("rebalance", "examgroup").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("examgroup").parquet(path)


def cells_of(exams: DataFrame, cells: DataFrame) -> DataFrame:
    """The rows of stored ``cells`` that belong to ``exams``; files of exam groups without any of them aren't read."""
    groups = exams.select(F.pmod(F.hash("examid"), F.lit(EXAM_GROUPS)).alias("g")).distinct().collect()
    return cells.where(F.col("examgroup").isin([r["g"] for r in groups])).join(exams, "examid", "left_semi")


def store_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str, merge_every: int) -> None:
    """Write a batch's newest row per cell to its own folder, and merge folders where a level is full."""
    _write_cells(batch, _cell_folder(table_dir, batch_id, batch_id))
    size = merge_every
    while (batch_id + 1) % size == 0:
        first = batch_id + 1 - size
        # a batch done again after a stop must not read the folder that it replaces
        _write_cells(stored_cells(spark, table_dir, first, below=size), _cell_folder(table_dir, first, batch_id))
        size *= merge_every


def start_cell_upsert_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                             files_per_batch: int = 1, merge_every: int = 16,
                             available_now: bool = True) -> StreamingQuery:
    """Stream score-row files into the current-cell table at ``table_dir``.

    Each batch writes its newest row per cell. Every ``merge_every`` batches
    their folders are merged into one, every ``merge_every`` of those into a
    larger one, and so on, so a reader opens few folders and a row is rewritten
    only as often as the table has such levels. Merged folders are not removed.
    ``table_dir`` and ``checkpoint_dir`` belong together.
    """
    if merge_every < 2:
        raise ValueError("merge_every must be at least 2")
    source = (
        spark.readStream.schema(SCHEMAS["problem_scores"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_batch(spark, batch, batch_id, table_dir, merge_every)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_cell_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained cells: one row per non-blank cell."""
    return clean_score_cells(stored_cells(spark, table_dir))
