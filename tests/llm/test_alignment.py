"""Token alignment against a comparison of all byte ranges, on made-up texts."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from examlens.llm import alignment, queries
from examlens.llm.packing import byte_letters


def _ranges(parts):
    ends = [0]
    for p in parts:
        ends.append(ends[-1] + len(p))
    return list(zip(ends, ends[1:], strict=False))


def _plain(text, whole, pieces):
    """(first ids, second ids, linked pairs, groups) by comparing every two ranges of bytes."""
    a = whole.encode(" " + text, add_special_tokens=False)
    letters = {c: bytes([b]) for c, b in byte_letters().items()}
    bytes_a = [b"".join(letters[c] for c in t) for t in a.tokens]
    b = pieces.encode(text)
    bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
        return [], [], [], ""
    ra, rb = _ranges(bytes_a), _ranges(bytes_b)
    links = [(x, y) for x, (p, q) in zip(a.ids, ra, strict=True) for y, (r, s) in zip(b, rb, strict=True) if p < s and r < q]
    groups, start = [], 0
    for cut in sorted({q for _, q in ra} & {s for _, s in rb}):
        one = [",".join(str(i) for i, (p, q) in zip(ids, r, strict=True) if start <= p and q <= cut) for ids, r in ((a.ids, ra), (b, rb))]
        groups.append("|".join(one))
        start = cut
    return a.ids, b, links, ";".join(groups)


def test_alignment_matches_all_ranges(spark, tmp_path):
    rng = random.Random(4)
    words = "the thtion über naïve 北京 don't 1234 ,,, <s> <|endoftext|> <0x41> x\ny a\tb é İ \U0001f600 vermögen".split(" ")
    texts = [None, "", " ", "  two  spaces ", "a▁b", "\n", "x", "a" * 500, "x y z", " lead", "trail ", "\x00 \x1c z"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)] + ["same text"] * 40 + ["the " * 300 + "end"]
    rows = [(None if i == 3 else i, t, "x") for i, t in enumerate(texts)]
    path = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3).write.parquet(f"{path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.aligned_tokens(spark, path).collect()}

    folder = os.environ["TOKENIZER_DIR"]
    whole, pieces = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    whole.encode_special_tokens = True
    plain = [_plain(t or "", whole, pieces) for t in texts]
    held = Counter(p for x in plain for p in set(x[2]))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    want = {
        i: (len(a), len(b), len(g.split(";")) if g else 0, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
            hashlib.sha256(g.encode()).hexdigest() if g else "")
        for (i, _, _), (a, b, links, g) in zip(rows, plain, strict=True)}
    assert got == want


def test_bitmaps_keep_counts():
    rng = random.Random(1)
    docs = [Counter({p: rng.choice([1, 1, 2, 5, 1000]) for p in rng.sample(range(40), k=rng.randint(0, 9))} | {7: 3}) for _ in range(alignment.BLOCK)]
    columns = alignment.inverted([b"".join(p.to_bytes(8, "little") * n for p, n in d.items()) for d in docs])
    assert columns["planes"].null_count < len(columns["pair"]) and columns["few"].null_count  # both forms occur
    back = [Counter() for _ in docs]
    for row, place, times in zip(*alignment.listed(columns["few"], columns["planes"]), strict=True):
        back[place][columns["pair"][int(row)].as_py()] += int(times)
    assert back == docs
    assert columns["documents"].to_pylist() == [sum(p.as_py() in d for d in docs) for p in columns["pair"]]
    assert columns["links"].to_pylist() == [sum(d[p.as_py()] for d in docs) for p in columns["pair"]]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokens(spark, str(tmp_path)).collect() == []
