"""Alignment of two tokenizers: which of their tokens cover the same text, and how many documents link each pair.

Every task aligns blocks of documents and inverts them: for each pair of
tokens it keeps a compressed bitmap of the block's documents, one plane for
every binary digit of how often the pair is linked there. The planes of a pair
OR-ed together are its documents, whose popcounts add up to the pair's count in
the corpus; with the digits weighed, they are its links. Counts then return to
the documents along the same bitmaps.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlens.llm.packing import ByteBpeEncoder
from examlens.session import materialized

# Documents of a block at most, and links from which a block is closed early; bound a task's memory.
BLOCK = 1024
BLOCK_LINKS = 2 << 20
# Documents aligned at a time, and distinct space-separated chunks whose alignment a Python worker remembers.
DOCS_AT_ONCE = 128
CHUNKS_KEPT = 400_000
# Bits of the second token's id within a pair.
SHIFT = 24
SPACE = "▁"

POSTINGS = "block long, pair long, documents long, links long, few binary, planes binary"
DOCUMENTS = "place int, digest string, n_a long, n_b long, n_groups long, n_links long"


class Aligner:
    """Aligns texts, each with a space before it, between a byte-level and a piece-level BPE tokenizer."""

    def __init__(self, byte_json: str, piece_model: bytes) -> None:
        encoding = ByteBpeEncoder(byte_json).encoding
        self.encode_bytes = encoding.encode_ordinary  # strings of special tokens are plain text
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        ids = range(self.pieces.get_piece_size())
        shown = [self.pieces.id_to_piece(i) for i in ids]
        of_piece = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in zip(ids, shown, strict=True)]
        special = set(encoding._special_tokens.values())
        of_byte = [b"" if i in special else encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        self.text = of_byte, of_piece
        self.size = tuple(np.array([len(t) for t in side]) for side in self.text)
        # how a token is written in a digest, by what follows it; the second tokenizer's after the first's
        self.written = [f"{i}{mark}" for mark in ",|" for i in range(len(of_byte))] + [f"{i}{mark}" for mark in ",;\n" for i in ids]
        self.apart = not any(SPACE in p.lstrip(SPACE) for p in shown)  # no piece reaches over a space
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def align(self, chunks: list[str]) -> list[tuple[str, bytes, int] | None]:
        """(groups, pairs, first tokenizer's tokens) of each chunk, encoded as one text joined by spaces.

        None where the tokens of either tokenizer don't spell the text.
        """
        text = " ".join(chunks)
        a = np.array(self.encode_bytes(" " + text), np.int64)
        b = np.array(self.pieces.encode(text), np.int64)
        raw = (" " + text).encode()
        if any(b"".join(map(spelt.__getitem__, ids.tolist())) != raw for spelt, ids in zip(self.text, (a, b), strict=True)):
            return [None] if len(chunks) == 1 else [self.align([c])[0] for c in chunks]
        end_a, end_b = np.cumsum(self.size[0][a]), np.cumsum(self.size[1][b])
        ends = np.union1d(end_a, end_b)
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)  # the two tokens over each stretch
        cuts = ends[end_a[at_a] == end_b[at_b]]
        chunk_ends = np.cumsum([len(c.encode()) + 1 for c in chunks])

        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + len(self.text[0]) * (end_a == cuts[group_a])
        closes = (end_b == cuts[group_b]).astype(np.int64) + np.isin(end_b, chunk_ends)
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + len(self.text[1]) * closes + 2 * len(self.text[0])
        groups = "".join(map(self.written.__getitem__, order.tolist()))[:-1].split("\n")

        pairs = ((a[at_a] << SHIFT) | b[at_b]).tobytes()
        link = [0, *(8 * np.searchsorted(ends, chunk_ends, side="right")).tolist()]
        tokens = np.diff(np.searchsorted(end_a, chunk_ends, side="right"), prepend=0).tolist()
        return [(g, pairs[x:y], n) for g, x, y, n in zip(groups, link[:-1], link[1:], tokens, strict=True)]

    def documents(self, texts: list[str]) -> list[tuple[str, bytes, int] | None]:
        """(groups, pairs, first tokenizer's tokens) of each whole text; None for an empty one or one not spelt.

        A single space between two other characters that aren't white space
        starts a new token in both, so chunks between such spaces are aligned
        once each. Other texts are aligned whole.
        """
        cut = [t.split(" ") for t in texts]
        clean = [self.apart and all(c and not c[0].isspace() and not c[-1].isspace() for c in chunks) for chunks in cut]
        if len(self.known) > CHUNKS_KEPT:
            self.known = {}
        new = list({c for chunks, ok in zip(cut, clean, strict=True) if ok for c in chunks if c not in self.known})
        if new:
            self.known |= zip(new, self.align(new), strict=True)
        out = []
        for text, chunks, ok in zip(texts, cut, clean, strict=True):
            found = [self.known[c] for c in chunks] if ok else self.align([text]) if text else [None]
            out.append(None if None in found else (";".join([x[0] for x in found]), b"".join([x[1] for x in found]), sum([x[2] for x in found])))
        return out


def binaries(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive stretches of an array as binary values of so many bytes; null where there are none."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype("<i4")
    valid = np.packbits(sizes > 0, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [pa.py_buffer(valid.tobytes()), pa.py_buffer(offsets.tobytes()), pa.py_buffer(values.tobytes())])


def inverted(pairs: list[bytes]) -> dict[str, pa.Array]:
    """One row per pair linked in a block of documents: how many have it, how many links, and its bitmaps.

    Bit ``place`` of plane p is set if binary digit p of the pair's number of
    links in that document is. The set bits are listed (``few``) or, where that
    is shorter, kept as whole planes of BLOCK bits (``planes``).
    """
    linked = np.frombuffer(b"".join(pairs), np.int64)
    place = np.repeat(np.arange(len(pairs)), [len(p) // 8 for p in pairs])
    key, times = np.unique(linked * BLOCK + place, return_counts=True)
    pair, begin = np.unique(key // BLOCK, return_index=True)
    which = np.repeat(np.arange(len(pair)), np.diff(np.r_[begin, len(key)]))
    digits = int(times.max(initial=0)).bit_length()
    row, plane = np.nonzero((times[:, None] >> np.arange(digits)) & 1)
    which, bit = which[row], plane * BLOCK + key[row] % BLOCK
    size = np.bincount(which, minlength=len(pair))
    height = np.zeros(len(pair), np.int64)
    np.maximum.at(height, which, plane + 1)
    dense = 2 * size > height * (BLOCK // 8)
    start = np.cumsum(height * dense) - height * dense
    bits = np.zeros(int((height * dense).sum()) * BLOCK, bool)
    bits[start[which][dense[which]] * BLOCK + bit[dense[which]]] = True
    return {
        "pair": pa.array(pair), "documents": pa.array(np.diff(np.r_[begin, len(key)])), "links": pa.array(np.add.reduceat(times, begin) if len(begin) else times),
        "few": binaries(bit[~dense[which]].astype("<u2"), 2 * size * ~dense), "planes": binaries(np.packbits(bits), height * dense * (BLOCK // 8)),
    }


def listed(few: pa.ChunkedArray, planes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, place, links that the digit stands for) of every set bit in rows of :func:`inverted`."""
    lists, whole = [x or b"" for x in few.to_pylist()], [x or b"" for x in planes.to_pylist()]
    bit = np.frombuffer(b"".join(lists), "<u2").astype(np.int64)
    row = np.repeat(np.arange(len(lists)), [len(x) // 2 for x in lists])
    size = np.array([len(x) * 8 for x in whole], np.int64)
    on = np.flatnonzero(np.unpackbits(np.frombuffer(b"".join(whole), np.uint8)))
    dense = np.searchsorted(np.cumsum(size), on, side="right")
    bit = np.r_[bit, on - (np.cumsum(size) - size)[dense]]
    return np.r_[row, dense], bit % BLOCK, np.int64(1) << (bit // BLOCK)


def align(docs: DataFrame, byte_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The alignment of every whole text, as (postings, documents), both stored.

    ``postings`` has a row per block of documents and linked pair of tokens
    (see :func:`inverted`). ``documents`` has one row per input row: its block and
    place there, tokens of either tokenizer, groups between places where both
    end a token, links (tokens that overlap) and the groups' digest. Null and
    empty texts, and texts that either tokenizer doesn't spell exactly, have no
    tokens and an empty digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_json, piece_model))
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"{POSTINGS}, {DOCUMENTS}, {id_col} {id_type}"
    names = [c.strip().split(" ")[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(*shared.value), TaskContext.get().partitionId() << 32
        kinds: list[pa.DataType] = []

        def rows(columns: dict[str, pa.Array], n: int) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(n, block))
            return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, t)) for c, t in zip(names, kinds, strict=True)], names=names)

        def closed(held: list[tuple]) -> Iterator[pa.RecordBatch]:
            columns = inverted([h[1] for h in held])
            yield rows(columns, len(columns["pair"]))
            told = {"place": pa.array(range(len(held)), pa.int32()), id_col: pa.array([h[0] for h in held], kinds[-1])}
            for i, name in enumerate(("digest", "n_a", "n_b", "n_groups", "n_links"), 2):
                told[name] = pa.array([h[i] for h in held], pa.string() if i == 2 else pa.int64())
            yield rows(told, len(held))

        held, links = [], 0
        for batch in batches:
            kinds = [pa.int64()] * 4 + [pa.binary()] * 2 + [pa.int32(), pa.string()] + [pa.int64()] * 4 + [batch.column(0).type]
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(at, DOCS_AT_ONCE)
                found = aligner.documents([t or "" for t in some.column(1).to_pylist()])
                for name, one in zip(some.column(0).to_pylist(), found, strict=True):
                    groups, pairs, n_a = one or ("", b"", 0)
                    n, cuts = len(pairs) // 8, groups.count(";") + 1 if groups else 0
                    held.append((name, pairs, hashlib.sha256(groups.encode()).hexdigest() if groups else "", n_a, n + cuts - n_a, cuts, n))
                    links += n
                    if len(held) == BLOCK or links > BLOCK_LINKS:
                        yield from closed(held)
                        held, links, block = [], 0, block + 1
        if held:
            yield from closed(held)

    stored = materialized(docs.select(id_col, text_col).mapInArrow(run, schema), "aligned-tokens")
    columns = lambda text: [re.split(r"\s+", c.strip())[0] for c in text.split(",")]
    return stored.where("pair is not null").select(*columns(POSTINGS)), stored.where("place is not null").select(id_col, "block", *columns(DOCUMENTS))


def pair_counts(postings: DataFrame) -> DataFrame:
    """(pair, documents, links, best) over all blocks; ``best`` if no other pair of its first token is in more documents.

    The first token's id is ``pair >> 24``, the second's the 24 bits below.
    """
    first = Window.partitionBy(F.shiftright("pair", SHIFT))  # holds at most one row per token of the other tokenizer
    counts = postings.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(first))


def scores(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """``documents`` with n_best, the links whose pair is its first token's best, and count_sum, the documents of all links' pairs added up.

    A block's bitmaps meet its documents in one task; a block is of bounded size.
    """
    names = [*documents.columns, "n_best", "count_sum"]
    schema = documents.withColumn("n_best", F.lit(0).cast("long")).withColumn("count_sum", F.lit(0).cast("long")).schema

    def add(key: tuple, pairs: pa.Table, docs: pa.Table) -> pa.Table:
        best, total = np.zeros(BLOCK, np.int64), np.zeros(BLOCK, np.int64)
        row, place, times = listed(pairs.column("few"), pairs.column("planes"))
        np.add.at(total, place, times * pairs.column("corpus").to_numpy()[row])
        np.add.at(best, place, times * pairs.column("best").to_numpy().astype(np.int64)[row])
        at = docs.column("place").to_numpy()
        return pa.table([*docs.columns, pa.array(best[at]), pa.array(total[at])], names=names)

    told = postings.select(F.col("block").alias("held_by"), "pair", "few", "planes").join(
        pair_counts(postings).select("pair", F.col("documents").alias("corpus"), "best"), "pair")
    return told.groupBy("held_by").cogroup(documents.groupBy("block")).applyInArrow(add, schema)
