"""Small files on whatever storage Spark can reach: progress marks of runs, and listings of inputs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple:
    """The storage that ``path`` lies on, and the path as it knows it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    storage, where = _open(spark, path)
    return storage.exists(where)


def write_bytes(spark: SparkSession, path: str, raw: bytes) -> None:
    """Create or replace a file of some megabytes at most."""
    storage, where = _open(spark, path)
    out = storage.create(where, True)
    try:
        out.write(bytearray(raw))
    finally:
        out.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file's content; None if there is none."""
    storage, where = _open(spark, path)
    if not storage.exists(where):
        return None
    file = storage.open(where)
    try:
        return bytes(file.readAllBytes()).decode()
    finally:
        file.close()


def listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``path``, in order."""
    storage, where = _open(spark, path)
    found, out = storage.listFiles(where, True), []
    while found.hasNext():
        file = found.next()
        out.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return sorted(out)


def finished_tables(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` whose Spark write has completed."""
    storage, where = _open(spark, path)
    if not storage.exists(where):
        return []
    folders = [f.getPath() for f in storage.listStatus(where) if f.isDirectory()]
    return sorted(f.getName() for f in folders if exists(spark, f"{f}/_SUCCESS"))


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the storage remove ``path``, made by this application, when the application ends."""
    storage, where = _open(spark, path)
    storage.mkdirs(where)
    storage.deleteOnExit(where)
