"""The language network: its gradients, what it learns from made-up texts, and odd rows."""

import random

import numpy as np

from examlens.llm import language_id
from examlens.llm.language_id import BLANK, Network, windows

SYLLABLES = {"xa": "ba do ku mi re", "xb": "szy prz wch ętn ąsk", "xc": "の は を に が"}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def test_gradients_match_differences():
    rng = np.random.default_rng(2)
    network = Network(3, units=4)
    for p in network.parameters():
        p[...] = rng.normal(0, 0.5, p.shape)
    codes, labels = rng.integers(0, 5, (6, 7)), rng.integers(0, 3, 7)
    codes[4:, 2] = BLANK

    def loss():
        odds, _ = network.label(codes)
        return -np.log(odds[:, np.arange(7), labels])[codes != BLANK].astype(float).sum()

    keep = ([], [])
    odds, _ = network.label(codes, keep)
    odds[:, np.arange(7), labels] -= 1
    odds *= (codes != BLANK)[:, :, None]
    found = network.readers[0].gradients(codes, keep[0], odds @ network.out[0].T)
    for table, gradient in zip(network.readers[0].inputs + network.readers[0].states, found, strict=True):
        for at in [(1, 2), (3, 0)]:
            old, step = table[at], 1e-2
            table[at] = old + step
            above = loss()
            table[at] = old - step
            below = loss()
            table[at] = old
            assert abs((above - below) / (2 * step) - gradient[at]) < 0.02 * (1 + abs(gradient[at]))


def test_windows_hold_whole_texts():
    texts = [b"", b"a" * 64, b"b" * 65, b"\xff", b"c" * 1000]
    codes, text = windows(texts)
    assert [bytes(codes[text == i][codes[text == i] != BLANK].astype(np.uint8)) for i in range(5)] == texts
    parts = list(language_id.read_at_once([b"x" * 300_000, b"y"]))
    assert sum((c[w == 0] != BLANK).sum() for c, w in parts) == 300_000 and len(parts) > 1


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, rng.randint(3, 60)), lang, 0.5) for i in range(240) for lang in [rng.choice(["xa", "xa", "xa", "xb", "xc"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").repartition(4)
    odd = spark.createDataFrame([(None, "ba do", "xa"), (1000, None, "xb"), (1001, "", "xa"), (1002, "12 … 3", "xc"), (1003, "の" * 90_000, None), (1003, "の", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 160").unionByName(odd, allowMissingColumns=True), steps=120)
    assert model[0] == ["xa", "xb", "xc"]
    told = language_id.identify(docs.where("doc_id >= 160"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in told) >= 0.95 * len(told) and all(0 <= r["score"] <= 1 for r in told)
    got = sorted((r["doc_id"] or 0, r["lang_pred"], r["score"] > 0) for r in language_id.identify(odd, model).collect())
    assert got == [(0, "xa", True), (1000, "und", False), (1001, "und", False), (1002, "und", False), (1003, "xc", True), (1003, "xc", True)]


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "ba do", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    assert [(r["lang_pred"], r["score"]) for r in language_id.identify(docs, model).collect()] == [("und", 0.0)]
    assert language_id.identify(docs.where("false"), model).collect() == []
