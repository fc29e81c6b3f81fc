"""Spelling variants against a plain comparison of all pairs, on made-up words."""

import random

from examlens.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _plain(counts: dict[str, int]) -> set[tuple]:
    words = {w: n for w, n in counts.items() if n >= 5}
    near = {w: sorted((-words[v], v) for v in words if _near(w, v)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n else None for w, n in words.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


def test_variants_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(250)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa", "aaabaaa"}
    long = "".join(rng.choices("abé", k=130))
    words |= {"ab" * 50, "ab" * 50 + "b", "ab" * 49 + "bb", "b" * 5000, "b" * 5001, "b" * 2500 + "a" + "b" * 2500}
    words |= {long, long[:60] + "x" + long[60:], long[:60] + "x" + long[61:], long[:60] + long[61:], "x" + long, long + "x"}
    counts = {w: 5 ** rng.randint(0, 6) + rng.randint(0, 2) for w in sorted(words)}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r) for r in got.collect()} == _plain(counts)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße STRASSE strasse's", None, "", "ÉCOLES écoles x" * 3, "a" * 300_000, "ÀÉÎõü÷ 1234567"]
    rows = [(t, "other") for t in texts] * 2
    got = {r["word"]: r["n"] for r in spelling.word_counts(spark.createDataFrame(rows, "text string, word string")).collect()}
    assert got["strasse"] == 4 and got["straße"] == 2 and got["a" * 300_000] == 2 and got["ÀÉÎõü÷"] == 2
    assert got["Écoles"] == 2 and got["xÉcoles"] == 4 and got["écoles"] == 6 and sum(got.values()) == 22


def test_no_words(spark):
    assert spelling.variants(spelling.word_counts(spark.createDataFrame([], "text string"))).collect() == []
