"""Spelling variants: words that differ in one letter, found among sorted rotations of all words.

A word with an end mark is written in all its rotations. Two words of one
length that differ in a single letter have rotations that end in just that
letter and are otherwise equal; if a word has one letter more than another,
one of its rotations without its last letter is a rotation of the other. So
sorting the rotations, once whole and once short of their last letter, puts
all words one edit apart side by side, and no two words are ever compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.session import materialized

LETTERS = "[A-Za-zÀ-ÿ]+"
# Stands behind the last letter of a word in its rotations.
END = "\0"
# Distinct words that a task counts before it passes them on.
WORDS_HELD = 300_000
# Rotations of words longer than this are sorted by a digest, as all of them together would take their length squared.
LONG = 100


def word_counts(docs: DataFrame, min_letters: int = 6, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """(word, n): how often each run of letters of at least ``min_letters`` occurs in all texts.

    Only A-Z are lower-cased. Null and empty texts have no words; repeated rows
    count as often as they occur; other columns are left out.
    """
    run = re.compile(letters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    found.update(w for w in run.findall(text.as_buffer().to_pybytes().lower().decode()) if len(w) >= min_letters)
                if len(found) > WORDS_HELD:
                    yield told()
                    found.clear()
        yield told()

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """(key, word, n, whole, replaces, deletes): every rotation of each word, whole and short of its last letter.

    A rotation short of a letter stands for all words that have another letter
    there (``replaces``), and for the word without it (``deletes``). Of a letter
    that stands twice or more in a row only the first counts as deleted, as the
    result is the same word.
    """
    word, size = F.col("word"), F.length("word")
    part = lambda first, last: F.substring(word, first, last - first + 1)
    row = lambda key, whole, replaces, deletes: F.struct(key.alias("key"), F.lit(whole).alias("whole"), F.lit(replaces).alias("replaces"), deletes.alias("deletes"))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: row(
        F.concat(part(i + 1, size), F.lit(END), part(F.lit(1), i)), True, False, F.lit(False)))
    short = F.transform(F.sequence(F.lit(1), size), lambda i: row(
        F.concat(part(i + 1, size), F.lit(END), part(F.lit(1), i - 1)), False, True, (i == 1) | (part(i, i) != part(i - 1, i - 1))))
    return words.select("word", "n", F.inline(F.concat(whole, short)))


def digests(word: str) -> tuple[np.ndarray, np.ndarray]:
    """128-bit digests of all rotations of a word with its end mark: short of their last letter, and whole.

    Row i of the first leaves out letter i; row i of the second begins at letter i. Equal strings have equal digests.
    """
    letters = np.frombuffer(f"{word}{END}{word}".encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    letters *= np.uint64(0x9E3779B97F4A7C15)
    letters ^= letters >> np.uint64(29)
    size, found = len(word) + 1, []
    for base in (0x100000001B3, 0xD6E8FEB86659FD93):
        power = np.cumprod(np.r_[np.uint64(1), np.full(len(letters), base, np.uint64)])
        back = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(base, -1, 1 << 64), np.uint64)])
        sums = np.r_[np.uint64(0), np.cumsum(letters * power[:-1])]
        begin = np.arange(size)
        found.append([(sums[begin[1:] + size - 1] - sums[begin[1:]]) * back[1:size], (sums[begin + size] - sums[begin]) * back[:size]])
    return np.stack([found[0][0], found[1][0]], axis=1), np.stack([found[0][1], found[1][1]], axis=1)


def _long_rotations(words: DataFrame) -> DataFrame:
    """As :func:`_rotations`, for words longer than LONG: only rotations that two words share, told by digests."""
    columns = "key binary, id binary, whole boolean, replaces boolean, deletes boolean"

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, word in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                short, whole = digests(word)
                first = np.r_[True, [a != b for a, b in zip(word, word[1:], strict=False)]]
                parts = [(b"d", whole, "whole")]
                if len(word) > LONG:
                    parts += [(b"r", short, "replaces"), (b"d", short[first], "deletes")]
                for mark, keys, role in parts:
                    flags = [pa.array(np.full(len(keys), role == r)) for r in ("whole", "replaces", "deletes")]
                    yield pa.RecordBatch.from_arrays([pa.array([mark + k.tobytes() for k in keys], pa.binary()), pa.array([name.as_py()] * len(keys), pa.binary()), *flags], names=["key", "id", "whole", "replaces", "deletes"])

    named = words.where(F.length("word") >= LONG).withColumn("id", F.unhex(F.md5("word")))
    group = Window.partitionBy("key")
    shared = named.select("id", "word").mapInArrow(rotate, columns).withColumn("size", F.count("*").over(group)).where("size > 1")
    return shared.join(named, "id").select("key", "word", "n", "whole", "replaces", "deletes")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near): how many words are one edit away, and the most frequent of them as (-n, word).

    ``words`` has distinct words with their frequency ``n``; equally frequent
    neighbours rank by code points. Words without any are left out. A group of
    rotations holds at most one word for each letter of the alphabet.
    """
    rows = _rotations(words.where(F.length("word") <= LONG)).withColumn("key", F.col("key").cast("binary")).unionByName(_long_rotations(words))
    group = Window.partitionBy("key").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("rank"), "word")
    number = lambda role: F.sum(F.col(role).cast("long")).over(group)
    most = lambda role, place=1: F.nth_value(F.when(F.col(role), entry), place, True).over(group)
    told = rows.select(
        "word", "whole", "replaces", "deletes", number("whole").alias("shorter"), number("replaces").alias("alike"), number("deletes").alias("longer"),
        most("whole").alias("short"), most("replaces").alias("first"), most("replaces", 2).alias("second"), most("deletes").alias("long"))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    count = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.when(F.col("replaces"), F.col("alike") - 1).otherwise(0) + F.when(F.col("deletes"), F.col("shorter")).otherwise(0))
    best = F.when(F.col("whole"), F.col("long")).otherwise(F.least(F.when(F.col("replaces"), other), F.when(F.col("deletes"), F.col("short"))))
    return told.select("word", count.alias("found"), best.alias("near")).where("found > 0").groupBy("word").agg(
        F.sum("found").alias("n_near"), F.min("near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends. Every pass doubles the steps taken."""
    reached = materialized(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = materialized(reached.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), "spelling-roots")
        reached = further.select("word", "root")
        if further.where("moved").isEmpty():
            return reached


def variants(words: DataFrame, min_count: int = 5, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word that occurs at least ``min_count`` times.

    Two words are near if exactly one inserted, deleted or replaced letter
    tells them apart; ``n_near`` counts a word's near words. Its ``form`` is the
    most frequent of them if that is at least ``times`` as frequent as the word
    itself, else null; ``root`` is the last word reached by following forms, or
    the word itself. ``times`` must be above 1, so that forms can't lead in a circle.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    frequent = materialized(words.where((F.col("n") >= min_count) & F.col("word").isNotNull()).select("word", "n"), "frequent-words")
    form_n = -F.col("near.rank")
    usual = form_n >= times * F.col("n")
    judged = materialized(frequent.join(near_words(frequent), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"), F.when(usual, form_n).alias("form_n")), "word-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
