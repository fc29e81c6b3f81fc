"""URL filter: a memory-mapped array of sorted 64-bit digests, searched for every rule that could fit a url."""

from __future__ import annotations

import mmap
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlens import session
from examlens.sources import storage

# A list of rules is stored in files of about so many bytes each.
SHARD_BYTES = 16 << 20
UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host, its letters A-Z in lower case, and path; both empty without a ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.split("?", 1)[0].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(UPPER_TO_LOWER), slash + path


class DigestShard:
    """Some rules: sorted digests, where each rule's text begins, and the texts, in one mapped file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:  # only pages that searches touch are in memory, once for all tasks of a machine
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        n = int(np.frombuffer(self.map, np.int64, 1)[0])
        self.digests = np.frombuffer(self.map, np.uint64, n, 8)
        self.begins = np.frombuffer(self.map, np.int64, n + 1, 8 + 8 * n)
        self.texts = 16 + 16 * n

    @staticmethod
    def pack(rules: list[tuple[int, bytes]]) -> bytes:
        """``rules`` as (digest, text); a text is host, path and verdict, each ended by a zero byte."""
        rules = sorted(rules)
        begins = np.cumsum([0, *(len(r[1]) for r in rules)], dtype=np.int64)
        return np.array([len(rules)], np.int64).tobytes() + np.array([r[0] for r in rules], np.uint64).tobytes() + begins.tobytes() + b"".join(r[1] for r in rules)

    def find(self, digests: np.ndarray, keys: list[bytes]) -> dict[int, str]:
        """Verdicts by position of the keys whose full text is in the shard."""
        at = np.searchsorted(self.digests, digests)
        there = np.flatnonzero((at < len(self.digests)) & (self.digests[np.minimum(at, len(self.digests) - 1)] == digests))
        found = {}
        for i in there.tolist():
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == digests[i]:  # equal digests of other rules
                text = self.map[self.texts + self.begins[j] : self.texts + self.begins[j + 1]]
                if text.startswith(keys[i]):
                    found[i] = text[len(keys[i]) : -1].decode()
                    break
                j += 1
        return found


def rule_key(host: str, path: str) -> bytes:
    return f"{host}\0{path}\0".encode()


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id_col, host, path, rule, verdict) of every url.

    ``rules`` holds (host, path, verdict). A rule fits its host and all hosts
    under it if the url's path starts with the rule's; the longest one decides,
    of equally long ones the one with the longer host. Urls that no rule fits,
    null ones among them, get ``default`` and a null rule. Of rules that
    differ in their verdict alone the last by alphabet counts; rules with nulls
    are ignored. Repeated pages are kept; other columns are left out.

    The list of rules is written to files that Spark copies to each executor's
    disk, so its size is bounded by that disk, not by memory.
    """
    spark = pages.sparkSession
    folder = session.run_dir(spark, "url-rules")
    shards: list[str] = []
    waiting, size, lengths, host_lengths = [], 0, set(), set()

    def store() -> None:
        shards.append(f"{folder.rsplit('/', 1)[1]}-{len(shards)}")
        storage.write_bytes(spark, f"{folder}/{shards[-1]}", DigestShard.pack(waiting))
        spark.sparkContext.addFile(f"{folder}/{shards[-1]}")

    listed = rules.dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    for host, path, verdict in listed.toLocalIterator():  # never more than one partition and one shard at a time
        key = rule_key(host, path)
        waiting.append((xxhash.xxh64_intdigest(key), key + verdict.encode() + b"\0"))
        lengths.add(len(path))
        host_lengths.add(len(host))
        size += len(waiting[-1][1]) + 16
        if size >= SHARD_BYTES:
            store()
            waiting, size = [], 0
    if waiting:
        store()
    id_type = pages.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = [DigestShard(SparkFiles.get(name)) for name in shards]
        for batch in batches:
            urls = [split_url(u) for u in batch.column(1).to_pylist()]
            keys, asks = [], []
            for row, (host, path) in enumerate(urls):
                ends = [n for n in lengths if n <= len(path)]
                # only hosts as long as some rule's are looked up, however many dots there are
                for size in host_lengths:
                    under = host[len(host) - size :]
                    if size > len(host) or (size < len(host) and host[-size - 1] != "."):
                        continue
                    for n in ends:
                        keys.append(rule_key(under, path[:n]))
                        asks.append((row, len(under) + n, len(under)))
            digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
            best: dict[int, tuple] = {}
            for shard in opened:
                for i, verdict in shard.find(digests, keys).items():
                    row, *rank = asks[i]
                    best[row] = max(best.get(row, ([-1],)), (rank, keys[i][:-1].replace(b"\0", b"", 1).decode(), verdict))
            told = [best.get(row, (None, None, default)) for row in range(len(urls))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), pa.string()) for c in ([u[0] for u in urls], [u[1] for u in urls], [t[1] for t in told], [t[2] for t in told]))],
                names=[id_col, "host", "path", "rule", "verdict"])

    return pages.select(id_col, url_col).mapInArrow(judge, f"{id_col} {id_type}, host string, path string, rule string, verdict string")
