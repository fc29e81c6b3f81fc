"""Streams end where the batch jobs are, whatever the arrival order, across a stop and restart."""

import os

import golden
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from examlens.operators.cells import clean_score_cells
from examlens.sources import sheets
from examlens.streaming import ingest
from test_sheets import LINES


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land_late_rows_last(rows, landing):
    """One file per wave, newest rows first, so late re-marks must not win."""
    late_first = rows.withColumn("_w", (F.col("loadedat") < F.lit(golden.T1)).cast("int"))
    for wave in (0, 1):
        late_first.where(F.col("_w") == wave).drop("_w").repartition(2).write.mode("append").parquet(landing)
        yield


def test_cell_upsert_stream_matches_batch(spark, tmp_path):
    rows = golden.tables(spark)["problem_scores"]
    landing, table, progress = (str(tmp_path / x) for x in ("landing", "cells", "progress"))
    for _ in _land_late_rows_last(rows, landing):
        ingest.start_cell_upsert_stream(spark, landing, table, progress, merge_every=2).awaitTermination()
    assert (tmp_path / "cells" / "batches=0-3" / "_SUCCESS").exists()  # four batches, merged twice over
    assert _rows(ingest.current_cell_table(spark, table)) == _rows(clean_score_cells(rows))


@pytest.mark.parametrize("unfinished", ["batches=3-3", "batches=2-3", "batches=0-3"])
def test_cell_upsert_stream_survives_a_stop_during_a_write(spark, tmp_path, monkeypatch, unfinished):
    rows = golden.tables(spark)["problem_scores"]
    landing, table, progress = (str(tmp_path / x) for x in ("landing", "cells", "progress"))
    folder = ingest._cell_folder

    def stops(table_dir, first, last):
        path = folder(table_dir, first, last)
        if path.endswith(unfinished) and not os.path.exists(path):
            os.makedirs(path)  # a started write: a folder with part of a file, and no mark of success
            with open(f"{path}/part-0.parquet", "w") as file:
                file.write("cut off")
            raise OSError("stopped")
        return path

    for _ in _land_late_rows_last(rows, landing):
        pass
    monkeypatch.setattr(ingest, "_cell_folder", stops)
    with pytest.raises(StreamingQueryException):
        ingest.start_cell_upsert_stream(spark, landing, table, progress, merge_every=2).awaitTermination()
    ingest.current_cell_table(spark, table).collect()  # readable meanwhile
    ingest.start_cell_upsert_stream(spark, landing, table, progress, merge_every=2).awaitTermination()
    assert _rows(ingest.current_cell_table(spark, table)) == _rows(clean_score_cells(rows))


def test_sheet_stream_matches_batch(spark, tmp_path):
    df = spark.createDataFrame(LINES, "sheetname string, lineno int, line string")
    landing, base = str(tmp_path / "landing"), str(tmp_path)
    for names in (["b.csv"], ["a.csv", "c.csv"]):
        df.where(F.col("sheetname").isin(names)).repartition(1).write.mode("append").parquet(landing)
        q = ingest.start_sheet_stream(spark, landing, f"{base}/rows", f"{base}/rejects", f"{base}/ckpt")
        q.awaitTermination()
    got = sorted(tuple(r) for r in ingest.sheet_stream_rows(spark, f"{base}/rows").collect())
    assert got == sorted(tuple(r) for r in sheets.score_sheet_long(df).collect())
    rej = sorted(tuple(r) for r in ingest.sheet_stream_rejects(spark, f"{base}/rejects").collect())
    assert rej == sorted(tuple(r) for r in sheets.sheet_line_rejects(df).collect())
