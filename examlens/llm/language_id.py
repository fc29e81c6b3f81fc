"""Language identification by a bidirectional gated recurrent network over bytes.

A text is read in windows of bytes, in both directions at once. At every byte
the network tells how likely each language is there; a document's probabilities
are the mean over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes of a window, and what fills up a shorter one.
WINDOW = 64
BLANK = 256
# Windows read at a time when scoring, and per training step.
WINDOWS_AT_ONCE = 2048
BATCH = 256
UNKNOWN = "und"


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: from -1 to 1 like tanh, at a tenth of its cost."""
    size = np.abs(x)
    size += 1
    x /= size
    return x


class Reader:
    """One direction of the network: a gated recurrent layer that reads windows byte by byte.

    ``inputs`` holds what each byte adds to the reset gate, the update gate and
    the candidate state, ``states`` what the state before adds.
    """

    def __init__(self, units: int, rng: np.random.Generator) -> None:
        self.inputs = [rng.normal(0, 0.5, (BLANK + 1, units)).astype(np.float32) for _ in range(3)]
        self.states = [rng.normal(0, 0.7 / units**0.5, (units, units)).astype(np.float32) for _ in range(3)]

    def read(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The state after each byte; ``codes`` and the result are ordered by place in the window first."""
        (in_reset, in_update, in_new), (of_reset, of_update, of_new) = self.inputs, self.states
        in_update[BLANK] = -1e9  # a blank leaves the state as it is
        steps, rows = codes.shape
        out = np.empty((steps, rows, len(of_new)), np.float32)
        state, byte = np.zeros(out.shape[1:], np.float32), np.empty(out.shape[1:], np.float32)
        for t in range(steps):
            reset, update, carried = state @ of_reset, state @ of_update, state @ of_new
            for gate, table in ((reset, in_reset), (update, in_update)):
                gate += np.take(table, codes[t], axis=0, out=byte, mode="clip")
                squash(gate)
                gate += 1
                gate *= 0.5
            new = carried * reset
            new += np.take(in_new, codes[t], axis=0, out=byte, mode="clip")
            squash(new)
            if keep is not None:
                keep.append((state, reset, update, carried, new))
            np.subtract(new, state, out=out[t])
            out[t] *= update
            out[t] += state
            state = out[t]
        return out

    def gradients(self, codes: np.ndarray, kept: list, told: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: gradients of ``inputs`` and ``states`` from those of the states read."""
        into = np.zeros((3, *told.shape), np.float32)
        states = [np.zeros_like(s) for s in self.states]
        carry = np.zeros(told.shape[1:], np.float32)
        for t in range(len(codes))[::-1]:
            before, reset, update, carried, new = kept[t]
            d = told[t] + carry
            d_new = d * update * (1 - np.abs(new)) ** 2
            d_update = d * (new - before) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2
            d_reset = d_new * carried * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2
            carry = d * (1 - update)
            for i, (x, y) in enumerate(((d_reset, d_reset), (d_update, d_update), (d_new, d_new * reset))):
                into[i, t] = x
                states[i] += before.T @ y
                carry += y @ self.states[i].T
        inputs = [np.zeros_like(t) for t in self.inputs]
        for table, d in zip(inputs, into, strict=True):
            np.add.at(table, codes.ravel(), d.reshape(-1, d.shape[2]))
        return inputs + states


class Network:
    """Both readers, and the weights that turn their states at a byte into the languages' probabilities there."""

    def __init__(self, languages: int, units: int = 8, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.readers = Reader(units, rng), Reader(units, rng)
        self.out = [rng.normal(0, 0.3, (units, languages)).astype(np.float32) for _ in range(2)]
        self.bias = np.zeros(languages, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.readers[0].inputs, *self.readers[0].states, *self.readers[1].inputs, *self.readers[1].states, *self.out, self.bias]

    def label(self, codes: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, list[np.ndarray]]:
        """(probabilities at each byte, states of both readers), by place in the window first."""
        onward = self.readers[0].read(codes, keep and keep[0])
        back = self.readers[1].read(codes[::-1], keep and keep[1])[::-1]
        odds = onward @ self.out[0]
        odds += back @ self.out[1]
        odds += self.bias
        np.exp(np.clip(odds, -30, 30, out=odds), out=odds)
        odds /= odds.sum(axis=2, keepdims=True)
        return odds, [onward, back]

    def train(self, codes: np.ndarray, labels: np.ndarray, steps: int, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of every byte's label; ``codes`` has one row per window."""
        rng = np.random.default_rng(1)
        mean, spread = ([np.zeros_like(p) for p in self.parameters()] for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(codes), BATCH)
            read = np.ascontiguousarray(codes[some].T)
            keep: tuple[list, list] = ([], [])
            odds, (onward, back) = self.label(read, keep)
            odds[:, np.arange(BATCH), labels[some]] -= 1
            odds *= (read != BLANK)[:, :, None] / np.float32(max(1, (read != BLANK).sum()))
            flat = odds.reshape(-1, odds.shape[2])
            found = [
                *self.readers[0].gradients(read, keep[0], odds @ self.out[0].T),
                *self.readers[1].gradients(read[::-1], keep[1], (odds @ self.out[1].T)[::-1]),
                onward.reshape(len(flat), -1).T @ flat, back.reshape(len(flat), -1).T @ flat, flat.sum(axis=0)]
            for p, g, m, s in zip(self.parameters(), found, mean, spread, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(windows, each one's text): whole texts cut into windows, the last of each filled up with blanks."""
    count = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    codes = np.full(count.sum() * WINDOW, BLANK, np.int64)
    raw = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts], np.int64)
    shift = WINDOW * (np.cumsum(count) - count) - (np.cumsum(size) - size)
    codes[np.arange(len(raw)) + np.repeat(shift, size)] = raw
    return codes.reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), count)


def fit(docs: DataFrame, per_language: int = 500, per_document: int = 8, steps: int = 300, id_col: str = "doc_id",
        text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], Network | None]:
    """(languages, network), learnt from the texts and non-null languages of ``docs``.

    The network is trained in one task, on a sample of bounded size: up to
    ``per_document`` windows, spread evenly over the whole text, of up to
    ``per_language`` documents of each language, taken by a hash of their ids.
    Every language is learnt however rare it is. Rows with a null id or text
    are ignored. Without any row to learn from there is no network.
    """
    rank = Window.partitionBy(lang_col).orderBy("hash", id_col)
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    # About twice as many ids as wanted pass by their hash alone, so that ranking never sees all of a frequent language.
    share = F.least(F.lit(1.0), 2.0 * per_language / F.col("n"))
    ids = usable.select(id_col, lang_col, F.pmod(F.xxhash64(id_col), F.lit(1 << 40)).alias("hash"))
    few = ids.join(F.broadcast(usable.groupBy(lang_col).agg(F.count("*").alias("n"))), lang_col).where(F.col("hash") <= share * (1 << 40))  # one row per language
    chosen = few.select(id_col, lang_col, "hash").distinct().withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_language)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(2).to_pylist():
                codes, _ = windows([text])
                some = codes[np.unique(np.linspace(0, len(codes) - 1, per_document).astype(int))] if len(codes) else codes
                out.append(some.astype("<i2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], names=["id", "lang", "codes"])

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("lang", pa.string()), ("codes", pa.binary())]))
        rows = rows.sort_by([("lang", "ascending"), ("codes", "ascending")])  # the same network whatever order rows arrive in
        codes = [np.frombuffer(c, "<i2").reshape(-1, WINDOW).astype(np.int64) for c in rows.column("codes").to_pylist()]
        languages, labels = np.unique(np.array(rows.column("lang").to_pylist(), object), return_inverse=True)
        if sum(map(len, codes)):
            network = Network(len(languages))
            network.train(np.concatenate(codes), np.repeat(labels, [len(c) for c in codes]), steps)
            weights = [p.astype("<f4").tobytes() for p in network.parameters()]
            yield pa.RecordBatch.from_arrays([pa.array([languages.tolist()]), pa.array([weights])], names=["languages", "weights"])

    texts = usable.select(id_col, lang_col, F.col(text_col).cast("binary")).join(chosen.select(id_col).distinct(), id_col)
    sample = texts.mapInArrow(cut, f"id {docs.schema[id_col].dataType.simpleString()}, lang string, codes binary")
    once = sample.groupBy("id").agg(F.max(F.struct("lang", "codes")).alias("x")).select("x.*")  # a repeated id counts once
    model = once.repartition(1).mapInArrow(trained, "languages array<string>, weights array<binary>").collect()
    if not model:
        return [], None
    languages, weights = model[0]
    network = Network(len(languages))
    for p, raw in zip(network.parameters(), weights, strict=True):
        p[...] = np.frombuffer(raw, "<f4").reshape(p.shape)
    return languages, network


def identify(docs: DataFrame, model: tuple[list[str], Network | None], text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred``, the likeliest language of the whole text, and ``score``, its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if nothing was learnt. Columns of these names are replaced.
    Equally likely languages rank by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    at, names = docs.columns.index(text_col), [*docs.columns, "lang_pred", "score"]
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, network = shared.value
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if told.as_py() and network else b"" for t, told in zip(batch.column(at), batch.column(len(names) - 2), strict=True)]
            sums = np.zeros((len(texts), max(1, len(languages))))
            for codes, text in read_at_once(texts):
                odds, _ = network.label(np.ascontiguousarray(codes.T))
                odds *= (codes.T != BLANK)[:, :, None]
                np.add.at(sums, text, odds.sum(axis=0))
            best = sums.argmax(axis=1)
            size = np.array([len(t) for t in texts])
            found = [languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), size.tolist(), strict=True)]
            score = np.minimum(1, sums[np.arange(len(texts)), best] / np.maximum(1, size))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string()), pa.array(score)], names=names)

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select("*", letters.alias("lang_pred")).mapInArrow(run, schema)


def read_at_once(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of whole texts, WINDOWS_AT_ONCE at a time, with the text that each is from; a long text spans several lots."""
    held, size = [], 0
    for i, text in enumerate(texts):
        for first in range(0, len(text), WINDOW * WINDOWS_AT_ONCE):
            held.append((i, text[first : first + WINDOW * WINDOWS_AT_ONCE]))
            size += -(-len(held[-1][1]) // WINDOW)
            if size >= WINDOWS_AT_ONCE:
                codes, which = windows([h[1] for h in held])
                yield codes, np.array([h[0] for h in held])[which]
                held, size = [], 0
    if held:
        codes, which = windows([h[1] for h in held])
        yield codes, np.array([h[0] for h in held])[which]
