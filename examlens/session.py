"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from examlens.sources import storage

_removed_at_exit: set[str] = set()

# Settings the analysis is designed for: adaptive execution (runtime join
# selection, partition coalescing and skew-join splitting), UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app: str = "examlens", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the recommended settings (for tests and the CLI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]").appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for durable intermediate tables and stream progress.

    Taken from the session's ``spark.checkpoint.dir``, a folder every executor
    can reach. Only a session that runs in one process may name none; a fresh
    local folder is then made and set.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    folder = folder or context.getCheckpointDir()
    if not folder:
        if not re.match(r"local($|\[)", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="examlens-")
        context.setCheckpointDir(folder)
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder under :func:`work_dir` for the outputs ``name`` made from ``source``: the same on every call."""
    return f"{work_dir(spark)}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate tables, removed when the application ends."""
    shared = f"{work_dir(spark)}/examlens-{spark.sparkContext.applicationId}"
    if shared not in _removed_at_exit:
        storage.remove_at_exit(spark, shared)
        _removed_at_exit.add(shared)
    return f"{shared}/{name}-{uuid.uuid4().hex}"


def materialized(df: DataFrame, name: str, rows_a_file: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder under :func:`run_dir` and read it back.

    The returned DataFrame scans the written table: its lineage is cut, so
    later plans neither recompute ``df`` nor lose it with an executor. Unlike
    an eager RDD checkpoint, the plan runs once.

    Spark gives a reading task as many files as make up a number of bytes,
    each counted as some megabytes more than it has. ``rows_a_file`` therefore
    limits the rows of a task too, for tables whose rows pack very tightly.
    """
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_a_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(df: DataFrame, each: int) -> int | None:
    """How many tasks give each about ``each`` of a stored table's rows; None if Spark's own number will do.

    Spark deals out by bytes. Rows of repeated ids pack so tightly that one
    task would get millions of them, which take gigabytes once unpacked.
    """
    spark = df.sparkSession
    tasks = -(-df.count() // each)
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))) if tasks > spark.sparkContext.defaultParallelism else None
