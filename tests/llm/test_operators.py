"""Each operator against a plain version on rows made up for the test, odd rows included."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from examlens.llm import bpe, components, embedding_dedup, packing, repeats, secret_scan, simhash, substring_dedup, topk, toxicity, url_filter

WORDS = "the of and thorn ration édit über casa STING on at er plank quern vole dusk".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: null, empty, short, long, exact and near copies, shared passages."""
    rng = random.Random(5)
    passage = prose(rng, 60)
    out = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "a b", 5: "x" * 300, 6: "x" * 280 + "y"}
    for i in range(7, 60):
        out[i] = "\n".join(prose(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 5)))
        if i % 5 == 0:
            out[i] += "\n" + passage + "\n" + prose(rng, 9)
        if i % 7 == 0:
            out[i] = out[i - 6]
        if i % 11 == 0 and out[i - 4]:
            out[i] = out[i - 4] + " " + rng.choice(WORDS)
    out[60] = prose(rng, 30000)
    out[61] = passage[100:] + "  é́ İ <|endoftext|> 日本語 \x85 '"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, id long").repartition(5)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def spec(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def groups(nodes, linked):
    """Smallest member of each node's component, for a test of two nodes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_components(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)] + [(500, i) for i in range(501, 540)]
    got = dict(components.connected_components(spark.createDataFrame(path, "a long, b long"), "a", "b").collect())
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90} | {i: 500 for i in range(500, 540)}


def test_repeated_lines(docs, texts, no_docs):
    got = {r["doc_id"]: r for r in substring_dedup.drop_repeated_lines(docs, min_words=5).collect()}
    seen = set()
    for i, text in texts.items():
        kept, at, spans = [], 0, []
        for line in (text or "").split("\n"):
            key = " ".join(line.lower().split())
            if key and key in seen:
                spans.append((at, at + len(line)))
            else:
                kept.append(line)
            seen.add(key)
            at += len(line) + 1
        assert got[i]["text"] == (None if text is None else "\n".join(kept))
        assert [tuple(s) for s in got[i]["removed_spans"]] == spans
        assert got[i]["digest"] == "x"
    assert substring_dedup.drop_repeated_lines(no_docs).count() == 0


def test_repeated_passage_within_lines(spark):
    passage = "So it went. The first vole saw nine planks at dusk. No. Every other vole had gone home before then!"
    rows = {1: f"One two three. {passage}", 2: f"Other words stand here before So it went.{passage[11:]} And these five words follow it.\nSo it went.",
            3: f"{passage}\nSo it went.", 4: "So it went. Nothing else is the same in here.", 5: f"A b c\n{passage.upper()}"}
    got = {r["doc_id"]: r for r in substring_dedup.drop_repeated_lines(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert got[1]["text"] == rows[1] and got[1]["removed_spans"] == [] and got[4]["text"] == rows[4]
    assert got[2]["text"] == "Other words stand here before So it went. And these five words follow it.\nSo it went."
    assert got[3]["text"] == "So it went. "  # no line before it opens with these three words, but one consists of them
    assert got[5]["text"] == "A b c"
    assert [rows[2][a:b] for a, b in got[2]["removed_spans"]] == ["The first vole saw nine planks at dusk. No. ", "Every other vole had gone home before then! "]


def test_repeated_short_lines(spark):
    """Lines of few words, or of many characters without a space, go like any other."""
    rows = {1: "All rights reserved.\n\n黄昏时分第一只田鼠看见了九块木板。其他田鼠都已经回家了。\nx", 2: "No. Every other vole had gone home.\n\nALL  rights reserved.\n\nend",
            3: "黄昏时分第一只田鼠看见了九块木板。其他田鼠都已经回家了。\nNo.\nEnd", 4: "x"}
    got = {r["doc_id"]: r["text"] for r in substring_dedup.drop_repeated_lines(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    assert got == {1: rows[1], 2: "No. Every other vole had gone home.\n\n\nend", 3: "No.", 4: ""}


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 8))
    rows = {i: (base[i % 40] + rng.normal(size=8) * rng.choice([0.05, 0.3])).tolist() for i in range(150)}
    rows |= {150: None, 151: [0.0] * 8, 152: [1.0, None], 153: [float("nan")] * 8, 154: [float("inf")] * 8, 155: [], 156: rows[3], 157: rows[3], 158: [1e200, 1e200], 159: [1.0, 1.0]}
    usable = {i: np.pad(np.array(v) / np.linalg.norm(np.array(v) / np.abs(v).max()) / np.abs(v).max(), (0, 8 - len(v))) for i, v in rows.items() if not 150 <= i <= 155}
    linked = lambda a, b: a in usable and b in usable and usable[a] @ usable[b] >= 0.9
    want = groups(list(rows), linked)
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(frame).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert {i: r["n_links"] for i, r in got.items()} == {i: sum(linked(i, j) for j in rows if j != i) for i in rows}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert embedding_dedup.near_duplicates(frame.where("false")).count() == 0


def test_vectors_of_nearly_one_direction(spark, monkeypatch):
    """Copies that differ by length and rounding fall into several cells whose centres nearly coincide."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(4)
    one = rng.normal(size=16)
    rows = [(i, (one * rng.uniform(0.1, 9)).astype("f4").astype(float).tolist() if i % 3 else rng.normal(size=16).tolist()) for i in range(600)]
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(600)] == links.tolist()
    assert {got[i]["component_id"] for i in range(600) if i % 3} == {min(got[i]["component_id"] for i in range(600) if i % 3)}


def test_vectors_without_id(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (None, None), (None, [0.0])]
    got = [tuple(r) for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()]
    assert sorted(got, key=str) == [(1, 1, 1, True), (2, 1, 1, False)] + [(None, 0, None, True)] * 3


def test_toxicity_held_out(spark):
    rng = random.Random(1)
    texts = [(i, prose(rng, rng.randint(0, 80)) + (" blockhead " if i % 5 == 0 else " ") + prose(rng, 20), int(i % 5 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t, _ in texts] + [(-1, None, 1.0), (-2, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts if i % 3] + [(5000, 1), (None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.3) == bool(y) for i, _, y in texts if i % 3 == 0]) > 0.95
    assert got[-1] == got[-2]
    assert toxicity.fit(docs, labels.where("false"))[2] == 0.0


def test_url_rules(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SHARD_BYTES", 40)  # several shards
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), (None, "/", "block")]
    urls = ["http://WWW.Example.com/en/1?q", "https://a.example.com/en/", "http://example.com/EN/", "http://example.com?x/en/", "x.net/es/", "ftp://é.net/es/#a", None, "", "://", "http://notexample.com/en/a", "http://a.org/en/", "http://" + "a." * 100_000 + "net/es/"]
    want = [("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"), ("example.com", "/EN/", "com/", "allow"),
            ("example.com", "", None, "keep"), ("", "", None, "keep"), ("é.net", "/es/", "net/es/", "block"), ("", "", None, "keep"), ("", "", None, "keep"), ("", "", None, "keep"),
            ("notexample.com", "/en/a", "com/", "allow"), ("a.org", "/en/", None, "keep"), ("a." * 100_000 + "net", "/es/", "net/es/", "block")]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r[0]: tuple(r)[1:] for r in url_filter.judge_urls(pages, listed, default="keep").collect()}
    assert [got[i] for i in range(len(urls))] == want
    assert url_filter.judge_urls(pages.where("false"), listed.where("false")).count() == 0


def test_top_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERIES_AT_ONCE", 6)
    monkeypatch.setattr(topk, "BINS", 64)
    rng = np.random.default_rng(2)
    rows = {i: rng.normal(size=6).round(2).tolist() for i in range(80)}
    rows |= {i: rows[4] for i in range(80, 110)} | {200: None, 201: [1.0, None], 202: [float("nan")], 203: [], 204: [2.0]}
    whole = {i: np.pad(np.floor(np.array(v) * 256), (0, 6 - len(v))) for i, v in rows.items() if i not in (200, 201, 202)}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>").repartition(4)
    got = [tuple(r) for r in topk.top_k(frame.where("vec_id % 10 = 0"), frame).orderBy("query_id", "rank").collect()]
    want = []
    for q in sorted(i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ x), i) for i, x in whole.items() if i != q)[:5]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert got == want
    assert topk.top_k(frame, frame.where("false")).count() == 0
    few = frame.where("vec_id < 3")
    assert topk.top_k(few, few).count() == 6
    assert topk.top_k(few.where("vec_id = 1"), few.where("vec_id = 1")).count() == 0


def test_top_scores_beyond_what_doubles_hold(spark):
    rng = np.random.default_rng(6)
    rows = {i: [float(x) for x in rng.integers(-5_000_000, 5_000_000, 4)] for i in range(60)}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = [tuple(r) for r in topk.top_k(frame.where("vec_id % 10 = 0"), frame).orderBy("query_id", "rank").collect()]
    whole = {i: [int(x) * 256 for x in v] for i, v in rows.items()}
    want = []
    for q in range(0, 60, 10):
        best = sorted((-sum(a * b for a, b in zip(whole[q], x, strict=True)), i) for i, x in whole.items() if i != q)[:5]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert got == want and max(abs(r[3]) for r in got) > 2**60


def test_secrets(spark):
    """The credentials here are made up for the test."""
    key, shared, hexa = "AKIA" + "Q7" * 10, "token: EXAMPLEVALUE", "0123456789abcdef" * 2
    texts = {1: f"é😀 {key} x", 2: f'PASSWORD = "hunter22" and token:token:abcdef {hexa}', 3: None, 4: "", 5: "api_key:short password:x", 6: "Zk3" * 12 + " AKIA123",
             7: shared, 8: shared, 9: shared, 10: "aB3dE5gH7jK9mN1pQ3sT5vW7", 11: "aB3dE5gH7jK9mN1pQ3sT5vW7", 12: "aB3dE5gH7jK9mN1pQ3sT5vW7"}
    docs = spark.createDataFrame([(i, t, f"o{i}", i) for i, t in texts.items()], "doc_id long, text string, source string, id long")
    found = secret_scan.find_secrets(docs, F.col("source"), F.col("source"))
    got = {r["id"]: [(secret_scan.KINDS[s["kind"]], s["start"], s["end"], s["live"]) for s in r["spans"]] for r in found.collect()}
    want = {}
    for i, t in texts.items():
        spans = [("assign", *m.span()) for m in re.finditer(secret_scan.ASSIGN.replace("(?i:(", "(?:(").replace("key))", "key))"), t or "", re.I | re.A) if len(m[2]) >= 6]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", t or "") if len(m[0]) >= 20]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", t or "") if len(m[0]) >= 24]
        want[i] = sorted(spans, key=lambda s: s[1])
    assert {i: [s[:3] for s in v if s[0] != "opaque"] for i, v in got.items() if v[0][0] != "opaque"} == {i: v for i, v in want.items() if v}
    assert got[7] == [("assign", 0, 19, False)] and got[1][0][3]
    assert got[6] == [("opaque", 0, 36, True)] and 10 not in got
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, found).collect()}
    assert clean[1] == "é😀 [secret] x" and clean[7] == shared and clean[3] is None and clean[4] == "" and hexa not in clean[2]


def test_secrets_of_rows_that_occur_twice(spark):
    """The credentials here are made up for the test."""
    key = "AKIA" + "Q7" * 10
    text = f"é {key} and password=hunter22 then {key[:-1]}Z end token: abcdef99"
    rows = [(1, text, "a"), (1, text, "a"), (1, text, "b"), (2, text[2:], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.find_secrets(docs, F.col("source"), F.col("source"))
    got = {r["id"]: [(s["start"], s["end"]) for s in r["spans"] if secret_scan.KINDS[s["kind"]] != "opaque"] for r in found.collect()}
    want = [m.span() for m in re.finditer(r"AKIA\w+|(password|token)[=:] ?\w+", text)]
    assert got == {1: want, 2: [(a - 2, b - 2) for a, b in want]}
    clean = sorted(r["text"] for r in secret_scan.redact(docs, found).collect())
    assert clean == ["[secret] and [secret] then [secret] end [secret]"] + ["é [secret] and [secret] then [secret] end [secret]"] * 3


def test_simhash(spark, docs, texts, no_docs):
    def plain(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    want = {i: plain(t) for i, t in texts.items()}
    root = groups(list(want), lambda a, b: (want[a] ^ want[b]).bit_count() <= 2)
    got = {r[0]: (r[1] % 2**64, r[2]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (want[i], root[i]) for i in want}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_close_fingerprints(spark):
    """Every chain of fingerprints two bits apart is found, none further apart."""
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(400):
        prints.append(rng.choice(prints) ^ (1 << rng.randrange(64)) ^ rng.choice([0, 1 << rng.randrange(64), 7 << 20]))
    prints = sorted(set(prints))
    root = groups(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = [(p - (p >> 63 << 64), i) for i, p in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, first long"), 2)
    got = dict(components.connected_components(links, "a", "b").collect())
    assert {i: got.get(i, i) for i in range(len(prints))} == root


def test_word_tokens_round_trip(docs, texts, no_docs):
    name = spec("word_bpe_49k.json")
    library = Tokenizer.from_str(name)
    for r in bpe.encode_decode(docs, name).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_decode(no_docs, name).count() == 0


@pytest.mark.parametrize("slice_bytes", [1 << 21, 1600])
def test_repeated_strings(docs, texts, no_docs, monkeypatch, slice_bytes):
    monkeypatch.setattr(repeats, "SLICE_BYTES", slice_bytes)
    first = {}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for i, text in raw.items():
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    got = {r["doc_id"]: r for r in repeats.drop_repeats(docs, 50).collect()}
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        assert got[i]["kept"] == kept and got[i]["n_bytes"] == len(text)
        assert len(got[i]["removed_spans"]) == int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
    assert repeats.drop_repeats(no_docs, 50).count() == 0


def test_repeat_groups_name_every_occurrence(docs, texts, no_docs):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    windows = {}
    for i, text in raw.items():
        for at in range(len(text) - 49):
            windows.setdefault(text[at : at + 50], []).append((i, at))
    groups = {}
    for r in repeats.repeat_groups(docs, 50).collect():
        groups.setdefault((r["first_id"], r["first_start"], r["size"]), []).append((r["id"], r["start"]))
    covered = set()
    for (first, at, size), found in groups.items():
        repeat = raw[first][at : at + size]
        places = [p for p in windows[repeat[:50]] if raw[p[0]][p[1] : p[1] + size] == repeat]
        assert sorted(found) == sorted(places) and min(found) == (first, at) and size >= 50
        covered |= {repeat[k : k + 50] for k in range(size - 49)}
    assert covered == {w for w, places in windows.items() if len({i for i, _ in places}) > 1}
    assert repeats.repeat_groups(no_docs, 50).count() == 0


def test_stack_scan_finds_maximal_repeats():
    """All suffixes of three made-up words, against every common string tried out."""
    words = ["abracadabra", "cadabrac", "abrab\0"]
    suffixes = sorted((w[k:], i, ord(w[k - 1]) if k else repeats.EDGE) for i, w in enumerate(words) for k in range(len(w)))
    common = [0] + [len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:], strict=False)]
    found = repeats.prefix_intervals(common, [s[2] for s in suffixes], [s[1] for s in suffixes])
    want = set()
    for text in {s[0][:n] for s in suffixes for n in range(1, len(s[0]) + 1)}:
        has = [s for s in suffixes if s[0].startswith(text)]
        left, right = {s[2] for s in has}, {s[0][len(text) :][:1] for s in has}
        if len({s[1] for s in has}) > 1 and (len(left) > 1 or repeats.EDGE in left) and (len(right) > 1 or "" in right):
            want.add((text, len(has)))
    assert {(suffixes[b][0][:n], e - b) for b, e, n in found.tolist()} == want


def test_packed_sequences(docs, texts, no_docs):
    name = spec("byte_bpe_50k.json")
    library = Tokenizer.from_str(name)
    rows = packing.pack(packing.token_pieces(docs, name, end_id=2, capacity=128), capacity=128).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        mine = sorted(pieces[i], key=lambda r: r["piece"])
        assert np.concatenate([np.frombuffer(r["token_ids"], "<u4") for r in mine]).tolist() == ids
        assert [r["start"] for r in mine] == [0, *np.cumsum([r["length"] for r in mine])[:-1].tolist()]
        assert all(r["length"] == 128 for r in mine[1:])
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [0, *np.cumsum([p[1] for p in parts])[:-1].tolist()] and sum(p[1] for p in parts) <= 128
    assert packing.pack(packing.token_pieces(no_docs, name, 2)).count() == 0


def test_packing_keeps_every_limit():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    sequence, _ = packing.best_fit(lengths, 100, 3, 5200.0 + 4801)
    for s in set(sequence.tolist()):
        mine = lengths[sequence == s]
        assert mine.sum() <= 100 and len(mine) <= 3 and (mine**2).sum() <= 10001
    sequence, _ = packing.best_fit(lengths, 100, 100, 1e4)
    assert sequence.max() + 1 <= max(lengths.sum() / 100, (lengths > 50).sum()) * 1.05


