"""Line deduplication: of every repeated line or sentence, in whichever document, only the first occurrence stays."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examlens.session import materialized

SENTENCE_END = re.compile(r"(?<=[.!?])[^\w\s]*\s+")


def units_of(line: str, min_words: int) -> list[tuple[int, int, list[str]]]:
    """(start, end, words) of the parts of a line, cut before every sentence of at least ``min_words`` words.

    Where a part begins depends only on what follows, so a passage is cut alike
    wherever it stands. Only a line's first part can have fewer words.
    """
    units, begin, at, words = [], 0, 0, []
    for end in [*(m.end() for m in SENTENCE_END.finditer(line)), len(line)]:
        sentence = line[at:end].lower().split()
        if at and len(sentence) >= min_words:
            units.append((begin, at, words))
            begin, words = at, []
        words += sentence
        at = end
    return [*units, (begin, len(line), words)]


def text_units(docs: DataFrame, min_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, end, digest) of every part of every line that isn't blank.

    Offsets count characters of the original text. The digest is of the part
    in lower case with single spaces between its words. A whole line of fewer
    than ``min_words`` words has digests of its own kind, as it repeats other
    lines but not the short opening of a longer one.
    """
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("digest", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = ([], [], [], [])
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                start = 0
                for line in (text or "").split("\n"):
                    units = units_of(line, min_words)
                    mark = "\n" if len(units) == 1 and len(units[0][2]) < min_words else ""
                    for begin, end, words in units if units[0][2] else []:
                        for column, value in zip(out, (i, start + begin, start + end, xxhash.xxh128_digest(mark + " ".join(words))), strict=True):
                            column.append(value)
                    start += len(line) + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if k == 3 else pa.int64()) for k, c in enumerate(out)], names=schema.names)

    return docs.select(F.col(id_col).cast("long"), text_col).where(F.col(id_col).isNotNull()).mapInArrow(run, schema)


def settled(text: str, spans: list[tuple[int, int]], min_words: int) -> list[tuple[int, int]]:
    """The repeated parts to remove: a line's short opening goes only together with what follows it."""
    begins = {start for start, _ in spans}
    return [(start, end) for start, end in spans if end in begins or text[end : end + 1] in ("", "\n") or len(text[start:end].split()) >= min_words]


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given parts; a line removed whole takes the line end after it, or before it if it is the last."""
    runs: list[list[int]] = []
    for start, end in spans:
        if runs and runs[-1][1] == start:
            runs[-1][1] = end
        else:
            runs.append([start, end])
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at:start])
        whole = (start == 0 or text[start - 1] == "\n") and text[end : end + 1] in ("", "\n")
        at = end + whole
    kept.append(text[at:])
    out = "".join(kept)
    return out[:-1] if at > len(text) and out.endswith("\n") else out


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, the text without repeated lines and sentences, plus ``removed_spans``.

    Every line counts, however short, but for blank ones, which stay. A passage
    that stands within lines is found by its sentences of at least
    ``min_words`` words. One repeats another if both have the same words,
    whatever their case and spacing. The occurrence with the smallest
    (id, offset) stays. ``removed_spans`` lists (start, end) of what is removed
    from the original text, empty if nothing. Null texts stay null.
    Rows that share an id share their removed lines' offsets, so ids should be
    unique; rows with a null id are returned as they are.
    """
    units = text_units(docs, min_words, id_col, text_col)
    keepers = units.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # Read from a table, the keepers are shuffled for the join, so that adaptive execution can split a very common line.
    keepers = materialized(keepers.select("digest", "first"), "repeated-lines")
    spans = (
        units.join(keepers, "digest").where(F.struct("id", "start") != F.col("first"))
        .groupBy(F.col("id").alias("span_id")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed_spans"))
    )
    left = docs.drop("removed_spans")
    joined = left.join(spans.hint("shuffle_hash"), left[id_col].cast("long") == spans["span_id"], "left").drop("span_id")
    at, last = left.columns.index(text_col), len(left.columns)
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    joined = joined.withColumn("removed_spans", F.coalesce("removed_spans", none))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column(at).to_pylist(), batch.column(last).to_pylist(), strict=True):
                gone = settled(text, [(s["start"], s["end"]) for s in spans], min_words) if spans and text is not None else []
                texts.append(without_spans(text, gone) if gone else text)
                removed.append([{"start": start, "end": end} for start, end in gone])
            for i, values in ((at, texts), (last, removed)):
                batch = batch.set_column(i, batch.schema.field(i), pa.array(values, batch.schema.field(i).type))
            yield batch

    return joined.mapInArrow(cut, joined.schema)
