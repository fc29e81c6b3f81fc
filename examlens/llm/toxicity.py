"""Toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 22
# Labelled documents the model is fitted on at most, taken by a hash of their ids.
SAMPLE = 10000
# Features in fewer labelled documents than this are left out of the model.
LEAST_DOCUMENTS = 4
TEXT_AT_ONCE = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
# Each byte's code within a word: letters A-Z as a-z; 0 for what stands between words.
CODES = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 0 for b in range(256)], np.uint64)
CODES[128:] = np.arange(128, 256)
# Powers of an odd number; bytes far into a very long word share the last one.
POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word, pair of neighbours, and pair with one word between.

    Words are runs of letters and digits, with all letters beyond ASCII.
    """
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    codes = CODES[raw]
    inside = codes > 0
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begun = np.zeros(len(raw), np.int32)
    begun[starts] = starts
    within = np.minimum(np.arange(len(raw), dtype=np.int32) - np.maximum.accumulate(begun), 63)
    words = np.add.reduceat(codes * POWERS[within], starts) * MIX
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    near, skip = text[1:] == text[:-1], text[2:] == text[:-2]
    grams = np.concatenate([words, (words[:-1] * np.uint64(31) + words[1:])[near], (words[:-2] * np.uint64(37) + words[2:])[skip]]) * MIX
    return np.concatenate([text, text[1:][near], text[2:][skip]]), (grams >> np.uint64(42)).astype(np.int64)


def slices(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """(position of the first, texts) with about TEXT_AT_ONCE bytes each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= TEXT_AT_ONCE:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 3, alpha: float = 1.0, beta: float = 1.0,
             l1: float = 3.0, l2: float = 1.0) -> tuple[np.ndarray, np.ndarray, float]:
    """(buckets, weights, bias) of the weights that aren't zero.

    Each coordinate has its own learning rate, which falls with the gradients
    it has seen, and stays at zero until their sum exceeds ``l1``.
    """
    documents = np.zeros(BUCKETS, np.int32)
    for at in rows:
        documents[at] += 1
    common = np.flatnonzero(documents >= LEAST_DOCUMENTS)
    place = np.full(BUCKETS, -1, np.int32)
    place[common] = np.arange(len(common))
    rows = [at[at >= 0] for at in (place[r] for r in rows)]
    z, n = np.zeros(len(common)), np.zeros(len(common))
    bias = 0.0
    bias_seen = 1.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zi = z[at]
        return np.where(np.abs(zi) > l1, -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    for turn in range(rounds):
        for i in np.random.default_rng(turn).permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - labels[i]
            seen = n[at]
            z[at] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / alpha * w
            n[at] = seen + g * g
            bias_seen += g * g
            bias -= alpha * g / np.sqrt(bias_seen)
    w = weights(slice(None))
    at = np.flatnonzero(w)
    return common[at], w[at], bias


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the classifier on at most ``sample`` labelled documents.

    Rows of ``labels`` with a null id or label are ignored, and so are labels
    without a document. Without any usable label every score is one half.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col).limit(sample)
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, texts in slices([t or b"" for t in batch.column(1).to_pylist()]):
                key = np.unique(np.stack(features(texts)).T @ np.array([BUCKETS, 1]))
                cuts = np.searchsorted(key, np.arange(1, len(texts)) * BUCKETS)
                out += [x.astype("<u4").tobytes() for x in np.split(key % BUCKETS, cuts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["label", "at"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("label", pa.int32()), ("at", pa.binary())]))
        if rows.num_rows:
            rows = rows.sort_by([("at", "ascending"), ("label", "ascending")])  # the same model whatever order rows arrive in
            at, weight, bias = fit_ftrl([np.frombuffer(a.as_buffer(), np.uint32) for a in rows.column("at")], rows.column("label").to_numpy().astype(float))
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, at]), pa.array(np.r_[bias, weight])], names=["bucket", "weight"])

    sample_features = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("label", F.col(text_col).cast("binary")).mapInArrow(hashed, "label int, at binary")
    model = sample_features.repartition(1).mapInArrow(trained, "bucket long, weight double").collect()  # one task, as the sample is bounded
    bias = [r["weight"] for r in model if r["bucket"] < 0]
    weights = [r for r in model if r["bucket"] >= 0]
    return np.array([r["bucket"] for r in weights], int), np.array([r["weight"] for r in weights], float), bias[0] if bias else 0.0


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``score``, the chance from 0 to 1 that the whole text is toxic.

    A null text scores as an empty one. A column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    at = docs.columns.index(text_col)
    schema = docs.withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, values, bias = shared.value
        weights = np.zeros(BUCKETS, np.float32)
        weights[buckets] = values
        for batch in batches:
            sums = np.full(batch.num_rows, bias)
            for first, texts in slices([t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(at)]):
                text, bucket = features(texts)
                told = np.flatnonzero(weights[bucket])
                key = np.unique(text[told] * BUCKETS + bucket[told])  # each feature counts once a text
                np.add.at(sums, first + key // BUCKETS, weights[key % BUCKETS])
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.mapInArrow(run, schema)
