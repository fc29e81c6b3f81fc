"""Exact repeated substrings across documents, by an enhanced suffix array in buckets.

Every window of ``length`` bytes holds one anchor: its k-byte string with the
smallest hash. First only hashes travel, to find the anchors that two documents
share. Windows in a row with the same shared anchor then travel together, as
one stretch of text, to the bucket of that anchor, so all occurrences of a
repeated window meet in one task. There the suffixes that start in the
stretches are sorted, and a stack scan over the common prefix lengths of
neighbours builds the tree of common-prefix intervals. An interval whose members
have different bytes to their left is a maximal repeat, with each place where it
occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
# Text hashed at once in a task, and stretches of text meant for one bucket.
SLICE_BYTES = 1 << 20
BUCKET_BYTES = 8 << 20
# Text of the documents that one task cuts, or sends stretches of.
BLOCK_BYTES = 6 << 20
# Most partitions that texts and stretches are dealt to; beyond that, partitions grow instead.
MOST_PARTITIONS = 20_000
# What stands to the left of a stretch's first byte: more text, which another anchor's bucket compares.
EDGE = 256


def word_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (9 to 24) that start at each position."""
    words = np.lib.stride_tricks.sliding_window_view(text, 8).copy().view("<u8").ravel()
    n = len(text) - size + 1
    h = words[:n] * MIX
    h ^= h >> np.uint64(29)
    for at in ([8] if size > 16 else []) + [size - 8]:
        h += words[at : at + n]
        h *= MIX
        h ^= h >> np.uint64(32)
    return h


def smallest_in_window(h: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value among each ``width`` in a row; the same for equal stretches of text."""
    at = np.uint64((1 << 20) - 1)
    packed = (h & ~at) | (np.arange(len(h), dtype=np.uint64) & at)  # the low bits tell positions apart; the leftmost wins
    span, low = 1, packed
    while span * 2 <= width:
        low = np.minimum(low[: len(low) - span], low[span:])
        span *= 2
    n = len(h) - width + 1
    low = np.minimum(low[:n], low[width - span : width - span + n])
    start = np.arange(n, dtype=np.uint64)
    return (start + ((low - start) & at)).astype(np.int64)


def stretches(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor, anchor's hash) of each stretch of windows with one anchor."""
    h = word_hashes(text, ANCHOR)
    anchor = smallest_in_window(h, length - ANCHOR + 1)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return first, np.diff(np.r_[first, len(anchor)]), anchor[first], h[anchor[first]]


def gather(text: np.ndarray, start: np.ndarray, size: np.ndarray, width: int) -> np.ndarray:
    """One row per stretch: ``size`` bytes from ``start``, filled up with zeros to ``width``."""
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[start]
    rows[np.arange(width, dtype=np.uint8) >= size[:, None].astype(np.uint8)] = 0
    return rows


def prefix_intervals(common: list[int], left: list[int], doc: list[int]) -> np.ndarray:
    """(begin, end, size) of each maximal repeat among sorted suffixes, as a range of them and its length in bytes.

    ``common[i]`` is the common prefix length of suffixes i - 1 and i, zero
    where they don't belong together; ``left`` is the byte before each, or EDGE.
    The stack holds the intervals still open, each inside the one below it. An
    interval counts if it can't grow to the left and lies in two documents.
    """
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int, int, int, int]] = []
    for i in range(1, len(doc) + 1):
        now = common[i] if i < len(doc) else 0
        begin, before, least, most = i - 1, left[i - 1], doc[i - 1], doc[i - 1]
        while stack and stack[-1][0] >= now:
            size, begin, b, low, high = stack.pop()
            before = b if b == before else EDGE
            least, most = min(low, least), max(high, most)
            if size == now:  # the interval goes on
                break
            if before == EDGE and least < most:
                found.append((begin, i, size))
        if now:
            stack.append((now, begin, before, least, most))
    return np.array(found, np.int64).reshape(-1, 3)


def maximal_repeats(doc: np.ndarray, right: np.ndarray, left: np.ndarray, behind: np.ndarray, windows: np.ndarray,
                    length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(offset, stretches, begins, sizes) of the maximal repeats that start ``offset`` bytes before their anchor.

    ``right`` holds each stretch from its anchor on, ``left`` what stands
    before the anchor, nearest byte first. A stretch has a window ``o`` bytes before
    the anchor for o from ``behind - windows + 1`` to ``behind``. The
    occurrences of repeat i are ``stretches[begins[i]:begins[i + 1]]``.
    """
    ahead = windows + length - 1 - behind  # bytes from the anchor to the stretch's end
    order = np.lexsort((ahead, *right.view(">u8").T[::-1]))
    doc, right, left, behind, windows, ahead = (x[order] for x in (doc, right, left, behind, windows, ahead))
    common = common_prefix(right[:-1], right[1:])
    before = np.zeros(len(doc), np.uint64)
    for o in range(left.shape[1] + 1):
        if o:
            before = (before + left[:, o - 1] + np.uint64(1)) * MIX
            before ^= before >> np.uint64(31)
        rows = np.flatnonzero((o <= behind) & (o > behind - windows))
        if len(rows) < 2:
            continue
        # Suffixes with the same first window, still in order: what follows the anchor, and o bytes before it.
        interval = np.r_[0, np.cumsum(common < length - o)].astype(np.uint64)
        key = (interval[rows] * MIX) ^ before[rows]
        by = np.argsort(key, kind="stable")
        begin = np.flatnonzero(np.r_[True, key[by][1:] != key[by][:-1]])
        members = rows[by]
        byte = left[members, o].astype(np.int64) if o < left.shape[1] else np.full(len(members), EDGE)
        byte[behind[members] == o] = EDGE
        low, high = np.minimum.reduceat(byte, begin), np.maximum.reduceat(byte, begin)
        apart = np.minimum.reduceat(doc[members], begin) < np.maximum.reduceat(doc[members], begin)
        # If all have the same byte to the left, the repeat starts there and is found at the next offset.
        sizes = np.diff(np.r_[begin, len(members)])
        some = np.repeat(apart & ((low < high) | (high == EDGE)), sizes)
        first = np.zeros(len(members), bool)
        first[begin] = True
        members, byte, first = members[some], byte[some], first[some]
        if not len(members):
            continue
        a, b = members[:-1], members[1:]
        shared = np.minimum(common_prefix(right[a], right[b]), np.minimum(ahead[a], ahead[b])) + o
        shared[first[1:]] = 0
        found = prefix_intervals([0, *shared.tolist()], byte.tolist(), doc[members].tolist())
        if not len(found):
            continue
        n = found[:, 1] - found[:, 0]
        begins = np.r_[0, np.cumsum(n)]
        yield o, order[members[np.repeat(found[:, 0] - begins[:-1], n) + np.arange(begins[-1])]], begins, found[:, 2]


def common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes each row of ``a`` and ``b`` have in common at the start."""
    differ = a != b
    at = differ.argmax(axis=1)
    return np.where(differ[np.arange(len(a)), at], at, a.shape[1])


class Stretch:
    """What a bucket needs of a set of stretches, as arrays that pack into one compressed value."""

    # ``twin`` is another document with the same stretch, or the document itself
    FIELDS = (("doc", "<i8"), ("twin", "<i8"), ("start", "<i8"), ("windows", "u1"), ("behind", "u1"))

    @staticmethod
    def pack(doc, twin, start, windows, behind, text) -> bytes:
        parts = [np.asarray(v, t).tobytes() for v, (_, t) in zip((doc, twin, start, windows, behind), Stretch.FIELDS, strict=True)]
        raw = len(doc).to_bytes(8, "little") + b"".join(parts) + text.tobytes()
        return packed(raw)

    @staticmethod
    def unpack(value: bytes) -> list[np.ndarray]:
        raw = unpacked(value)
        n, at, out = int.from_bytes(raw[:8], "little"), 8, []
        for _, kind in Stretch.FIELDS:
            out.append(np.frombuffer(raw, kind, n, at))
            at += out[-1].nbytes
        return [*out, np.frombuffer(raw, np.uint8, offset=at)]


def packed(raw: bytes) -> bytes:
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpacked(value: bytes) -> bytes:
    return pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd", asbytes=True)


def sliced(batches: Iterator[tuple[list, list]], length: int) -> Iterator[list]:
    """(text, id, offset) of about SLICE_BYTES of text at a time; a longer document is cut, its windows whole."""
    held, n = [], 0
    for ids, texts in batches:
        for i, raw in zip(ids, texts, strict=True):
            text = np.frombuffer(raw, np.uint8)
            for at in range(0, max(0, len(text) - length + 1), SLICE_BYTES // 4):
                held.append((text[at : at + SLICE_BYTES // 4 + length - 1], i, at))
                n += len(held[-1][0])
                if n >= SLICE_BYTES:
                    yield held
                    held, n = [], 0
    if held:
        yield held


def all_stretches(held: list, length: int) -> tuple[np.ndarray, ...]:
    """(doc, first window in the document, windows, bytes before the anchor, anchor's hash, place in the slice)."""
    found, begin = [], 0
    for piece, i, at in held:
        first, windows, anchor, h = stretches(piece, length)
        found.append((np.full(len(first), i), first + at, windows, anchor - first, h, first + begin))
        begin += len(piece)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def anchor_keys(code: np.ndarray, bucket: np.ndarray | int) -> np.ndarray:
    """What tells anchors apart: 32 bits of the hash, and the bucket."""
    return (code.astype(np.uint64) << np.uint64(32)) | np.asarray(bucket).astype(np.uint64)


def by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(group, its rows) for every group."""
    order = np.argsort(group, kind="stable")
    names, cuts = np.unique(group[order], return_index=True)
    yield from zip(names.tolist(), np.split(order, cuts[1:]), strict=True)


def blocks_of(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int, int]:
    """(block, id, raw) of all documents, the number of blocks and that of buckets."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("raw")).where("id is not null")
    size = texts.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    blocks = next(n for n in range(size // BLOCK_BYTES + 2, 1 << 62) if all(n % k for k in range(2, int(n**0.5) + 1)))  # a prime spreads any ids
    texts = texts.select(F.pmod("id", F.lit(blocks)).cast("int").alias("block"), "id", "raw")
    return dealt_by(texts, "block", blocks), blocks, size // (2 * BUCKET_BYTES) + 1


def dealt_by(rows: DataFrame, key: str, n: int) -> DataFrame:
    """``rows`` with the keys 0 to n - 1 dealt out in turn, as hashes would put several into one partition."""
    return rows.repartitionById(min(n, MOST_PARTITIONS), F.col(key))


def shared_anchors(texts: DataFrame, length: int, buckets: int, blocks: int) -> DataFrame:
    """(block, bucket, codes): the anchors in each block of documents that two documents share.

    A block names each of its anchors once, however many of its documents have it.
    """

    def send(docs: pa.Table) -> pa.Table:
        hashes, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for held in sliced([(docs.column("id").to_pylist(), docs.column("raw").to_pylist())], length):
            doc, _, _, _, h, _ = all_stretches(held, length)
            hashes.append(h)
            ids.append(doc)
        h, doc = np.concatenate(hashes), np.concatenate(ids)
        by = np.argsort(h)
        h, doc = h[by], doc[by]
        begin = np.flatnonzero(np.r_[True, h[1:] != h[:-1]]) if len(h) else np.zeros(0, np.int64)
        two = np.maximum.reduceat(doc, begin) > np.minimum.reduceat(doc, begin) if len(h) else np.zeros(0, bool)
        h = h[begin]
        rows = [(b, packed((h[some] >> np.uint64(32)).astype("<u4").tobytes() + two[some].tobytes())) for b, some in by_group((h % np.uint64(buckets)).astype(np.int64))] if len(h) else []
        return pa.table({"block": pa.array([docs.column("block")[0].as_py()] * len(rows), pa.int32()), "bucket": pa.array([r[0] for r in rows], pa.int32()), "packed": pa.array([r[1] for r in rows], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        raws = [unpacked(v) for v in table.column("packed").to_pylist()]
        codes = [np.frombuffer(raw, "<u4", len(raw) // 5) for raw in raws]
        two = np.concatenate([np.frombuffer(raw, bool, offset=len(raw) // 5 * 4) for raw in raws])
        names, place, count = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
        shared = count > 1
        shared[place[two]] = True
        marks = np.split(shared[place], np.cumsum([len(c) for c in codes])[:-1])
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "codes": pa.array([c[m].tobytes() for c, m in zip(codes, marks, strict=True)], pa.binary())})

    sent = texts.groupBy("block").applyInArrow(send, "block int, bucket int, packed binary")
    found = dealt_by(sent, "bucket", buckets).groupBy("bucket").applyInArrow(meet, "block int, bucket int, codes binary")
    return dealt_by(found, "block", blocks)


def shared_stretches(texts: DataFrame, length: int, buckets: int, blocks: int) -> DataFrame:
    """(bucket, packed, copies): stretches of text around shared anchors.

    Of equal stretches in a slice of a block only those of the smallest id go
    to their bucket. The others are named in ``copies``, as (id, start, end, id and
    start of the one that goes), in rows without text and with any bucket.
    """

    def deal(docs: pa.Table, shared: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        told = zip(shared.column("codes").to_pylist(), shared.column("bucket").to_pylist(), strict=True)
        keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *(anchor_keys(np.frombuffer(c, "<u4"), b) for c, b in told)]))
        for held in sliced([(docs.column("id").to_pylist(), docs.column("raw").to_pylist())] if len(keys) else [], length):
            found = all_stretches(held, length)
            key = anchor_keys(found[4] >> np.uint64(32), found[4] % np.uint64(buckets))
            there = keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key
            if not there.any():
                continue
            doc, start, windows, behind, h, where = (x[there] for x in found)
            text = np.concatenate([x[0] for x in held])
            block = gather(text, where, windows + length - 1, 2 * length - ANCHOR + 7 & ~7)
            whole = np.zeros(len(doc), np.uint64)
            for word in block.view("<u8").T:
                whole = (whole + word + np.uint64(1)) * MIX
                whole ^= whole >> np.uint64(32)
            by = np.lexsort((doc, whole))
            begin = np.flatnonzero(np.r_[True, whole[by][1:] != whole[by][:-1]])
            n = np.diff(np.r_[begin, len(by)])
            lead = np.repeat(by[begin], n)
            first = doc[by] == doc[lead]
            twin = doc.copy()
            twin[by[begin]] = doc[by[begin + n - 1]]
            copy, keep = by[~first], by[first]
            for b, at in by_group((h[keep] % np.uint64(buckets)).astype(np.int64)):
                some = keep[at]
                sizes = windows[some] + length - 1
                flat = np.repeat(where[some] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                rows.append((b, Stretch.pack(doc[some], twin[some], start[some], windows[some], behind[some], text[flat]), None))
            if len(copy):
                same = np.stack([doc[copy], start[copy], start[copy] + windows[copy] + length - 1, doc[lead[~first]], start[lead[~first]]], axis=1)
                rows.append((int(same[0].sum()) % buckets, None, packed(same.astype("<i8").tobytes())))
        return pa.table({name: pa.array([r[i] for r in rows], t) for i, (name, t) in enumerate((("bucket", pa.int32()), ("packed", pa.binary()), ("copies", pa.binary())))})

    shared = shared_anchors(texts, length, buckets, blocks)
    dealt = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(deal, "bucket int, packed binary, copies binary")
    return dealt_by(dealt, "bucket", buckets)


def copies_in(column: pa.ChunkedArray) -> np.ndarray:
    """Rows (id, start, end, id and start of the equal stretch that was compared)."""
    return np.concatenate([np.zeros((0, 5), np.int64), *(np.frombuffer(unpacked(v), "<i8").reshape(-1, 5) for v in column.to_pylist() if v is not None)])


def repeats_in(column: pa.ChunkedArray, length: int, twins: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """(id, begin, size, repeat, stretch's begin, whether a twin) of the occurrences of a bucket's maximal repeats, in parts.

    With ``twins``, a stretch that has copies stands there twice, so that what only they share is a repeat too.
    """
    parts = [Stretch.unpack(p) for p in column.to_pylist() if p is not None]
    if not parts:
        return
    doc, twin, start, windows, behind, text = (np.concatenate(x) for x in zip(*parts, strict=True))
    windows, behind = windows.astype(np.int64), behind.astype(np.int64)
    sizes = windows + length - 1
    where = np.cumsum(sizes) - sizes
    again = np.flatnonzero(twin != doc) if twins else np.zeros(0, np.int64)
    added = np.r_[np.zeros(len(doc), bool), np.ones(len(again), bool)]
    doc = np.r_[doc, twin[again]]
    start, windows, behind, where, sizes = (np.r_[x, x[again]] for x in (start, windows, behind, where, sizes))
    anchors = np.frombuffer(gather(text, where + behind, np.full(len(doc), ANCHOR), 24).tobytes(), "<u8").reshape(-1, 3)
    h = ((anchors[:, 0] * MIX ^ anchors[:, 1]) * MIX) ^ anchors[:, 2]
    by = np.argsort(h)
    begin = np.flatnonzero(np.r_[True, h[by][1:] != h[by][:-1]])
    among = np.maximum.reduceat(doc[by], begin) > np.minimum.reduceat(doc[by], begin)
    some = by[np.repeat(among, np.diff(np.r_[begin, len(by)]))]  # anchors that two documents share
    if not len(some):
        return
    doc, start, windows, behind, where, sizes, added = (x[some] for x in (doc, start, windows, behind, where, sizes, added))
    right = gather(text, where + behind, sizes - behind, length + 7 & ~7)
    left = gather(text[::-1], len(text) - where - behind, behind, length - ANCHOR)
    for o, rows, begins, size in maximal_repeats(doc, right, left, behind, windows, length):
        n = np.diff(begins)
        yield doc[rows], (start + behind)[rows] - o, np.repeat(size, n), np.repeat(np.arange(len(n)), n), start[rows], added[rows]


def repeat_groups(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(first_id, first_start, size, id, start): every occurrence of the strings that documents repeat.

    A group is a string of ``size`` bytes, at least ``length``, that occurs in two
    documents or more and whose occurrences don't all go on alike. It is named by
    its first occurrence and has one row per occurrence, that one included.
    Strings are compared around anchors, in stretches of up to 2 * length - 20 bytes:
    a longer repeat is a chain of groups that overlap, and so is one that crosses
    the parts in which texts of over 256 KB are compared. Nulls, repeated ids and ``length``
    are handled as in ``drop_repeats``.
    """
    texts, blocks, buckets = blocks_of(docs, id_col, text_col)
    dealt = shared_stretches(texts, length, buckets, blocks)
    names = ("first_id", "first_start", "size", "id", "start", "stretch")

    def match(table: pa.Table) -> pa.Table:
        out = [np.zeros((0, 6), np.int64)]
        for doc, begin, size, group, stretch, added in repeats_in(table.column("packed"), length, twins=True):
            by = np.lexsort((begin, doc, added, group))
            lead = by[np.flatnonzero(np.r_[True, group[by][1:] != group[by][:-1]])]
            out.append(np.stack([doc[lead][group], begin[lead][group], size, doc, begin, stretch], axis=1)[~added])
        rows = np.concatenate(out)
        return pa.table({name: rows[:, i] for i, name in enumerate(names)})

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = copies_in(pa.chunked_array([batch.column(0)]))
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, i]) for i in (0, 1, 3, 4)], names=["copy_id", "copy_start", "id", "stretch"])

    found = dealt.groupBy("bucket").applyInArrow(match, ", ".join(f"{n} long" for n in names))
    copies = dealt.where("copies is not null").select("copies").mapInArrow(copied, "copy_id long, copy_start long, id long, stretch long")
    others = found.join(copies, ["id", "stretch"]).select("first_id", "first_start", "size", F.col("copy_id").alias("id"), (F.col("copy_start") + F.col("start") - F.col("stretch")).alias("start"))
    return found.drop("stretch").unionByName(others)


def repeated_spans(texts: DataFrame, length: int, buckets: int, blocks: int) -> DataFrame:
    """(block, id, start, end): bytes of each document that maximal repeats share with a smaller id; spans may overlap."""

    def match(table: pa.Table) -> pa.Table:
        out = [copies_in(table.column("copies"))[:, :3]]
        for doc, begin, size, group, _, _ in repeats_in(table.column("packed"), length, twins=False):
            least = np.minimum.reduceat(doc, np.flatnonzero(np.r_[True, group[1:] != group[:-1]]))
            later = doc > least[group]
            out.append(np.stack([doc, begin, begin + size], axis=1)[later])
        rows = joined(np.concatenate(out))
        return pa.table({"block": (rows[:, 0] % blocks).astype(np.int32), "id": rows[:, 0], "start": rows[:, 1], "end": rows[:, 2]})

    found = shared_stretches(texts, length, buckets, blocks).groupBy("bucket").applyInArrow(match, "block int, id long, start long, end long")
    return dealt_by(found, "block", blocks)


def joined(spans: np.ndarray) -> np.ndarray:
    """Spans (doc, start, end) sorted, those that touch or overlap as one."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    if not len(spans):
        return spans
    new = np.r_[True, spans[1:, 0] != spans[:-1, 0]]
    group = np.cumsum(new) - 1
    width = int(spans[:, 2].max()) + 1  # a text and a task's documents number under 2^31 each, so the product fits
    end = np.maximum.accumulate(spans[:, 2] + group * width) - group * width  # furthest end so far, within each document
    lead = new.copy()
    lead[1:] |= spans[1:, 1] > end[:-1]
    last = np.r_[np.flatnonzero(lead)[1:], len(spans)] - 1
    return np.stack([spans[lead, 0], spans[lead, 1], end[last]], axis=1)


def drop_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, kept binary, removed_spans) of every document.

    Every byte covered by a string of ``length`` bytes that also starts in a
    document with a smaller id is removed. Strings are judged on the whole
    input, as UTF-8 bytes, and never cross documents; ``removed_spans`` are
    maximal (start, end) in bytes. Null texts count as empty. Rows with the same
    id count as one document's parts and never repeat each other; rows with a
    null id are dropped; other columns are left out. ``length`` is 28 to 120.
    """
    texts, blocks, buckets = blocks_of(docs, id_col, text_col)
    spans = repeated_spans(texts, length, buckets, blocks)

    def cut(whole: pa.Table, marks: pa.Table) -> pa.Table:
        merged = joined(np.stack([marks.column(c).to_numpy() for c in ("id", "start", "end")], axis=1))
        ids = whole.column("id").to_pylist()
        begin, end = (np.searchsorted(merged[:, 0], ids, side).tolist() for side in ("left", "right"))
        kept, removed, sizes = [], [], []
        for raw, a, b in zip(whole.column("raw").to_pylist(), begin, end, strict=True):
            spans, at, parts = merged[a:b, 1:].tolist(), 0, []
            for first, last in spans:
                parts.append(raw[at:first])
                at = last
            kept.append(b"".join([*parts, raw[at:]]))
            removed.append([{"start": first, "end": last} for first, last in spans])
            sizes.append(len(raw))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({id_col: whole.column("id"), "n_bytes": pa.array(sizes, pa.int64()), "kept": pa.array(kept, pa.binary()), "removed_spans": pa.array(removed, kind)})

    schema = f"{id_col} long, n_bytes long, kept binary, removed_spans array<struct<start:bigint,end:bigint>>"
    return texts.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, schema)
