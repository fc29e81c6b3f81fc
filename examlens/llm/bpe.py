"""BPE encoding by dynamic programming over prefixes, and decoding.

For any word, the encoding of each of its prefixes ends in exactly one token.
An automaton lists all tokens that end at a position; the right one is the
one that byte-pair merging would leave beside the last token of what stands
before it. Following these last tokens back from the word's end gives the ids
that merging gives, without merging.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

NEVER = 1 << 60
# Distinct words whose ids a Python worker remembers.
WORDS_KEPT = 700_000
# Below this letter, lower-casing letter by letter and composing accents are what Python does.
LATIN_END = "\u0250"
# A word's last letter is another symbol than the same letter within it.
LAST = 0x10000


class PrefixBpe:
    """Encodes words of a BPE vocabulary whose tokens may carry an end-of-word suffix."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.token = {i: t for t, i in self.vocab.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.token |= {i: t for t, i in self.special.items()}
        self.split = regex.compile(next(x["pattern"]["Regex"] for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"))
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank = {(self._symbols(a), self._symbols(b)): r for r, (a, b) in enumerate(merges)}
        self.id = {self._symbols(t): i for t, i in self.vocab.items() if t not in self.special}
        self.matches = ahocorasick.Automaton()
        for text in self.id:
            self.matches.add_word(text, text)
        self.matches.make_automaton()
        self.edges = lru_cache(1 << 17)(self._edges)
        self.beside = lru_cache(1 << 20)(self._beside)
        self.known: dict[str, tuple[bytes, str]] = {}

    def _symbols(self, token: str) -> str:
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            token = token[: -len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    def _edges(self, text: str) -> tuple[list, list] | None:
        """How merging builds this token: each part at its left and at its right edge, with the merge that ends it.

        None if merging the text doesn't end in one token.
        """
        parts = list(text)
        left, right = [], []
        while len(parts) > 1:
            best, at = min((self.rank.get(p, NEVER), i) for i, p in enumerate(zip(parts, parts[1:], strict=False)))
            if best == NEVER:
                return None
            if at == 0:
                left.append((parts[0], best))
            if at == len(parts) - 2:
                right.append((parts[-1], best))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (text, NEVER)], [*right, (text, NEVER)]

    def _beside(self, before: str, after: str) -> bool:
        """Whether merging the joined text leaves these two tokens as they are.

        It doesn't if two parts that meet at the border merge before either is
        used up within its own token; of equal merges the leftmost goes first.
        """
        for a, a_ends in self.edges(before)[1]:
            for b, b_ends in self.edges(after)[0]:
                merge = self.rank.get((a, b), NEVER)
                if merge < a_ends and merge <= b_ends and merge < NEVER:
                    return False
        return True

    def word(self, word: str) -> list[int]:
        """The ids of one word, given in the vocabulary's byte letters."""
        if self.suffix:
            word = word[:-1] + chr(ord(word[-1]) + LAST)
        last: list[str | None] = [None] * (len(word) + 1)
        for end, token in self.matches.iter(word):
            start = end + 1 - len(token)
            if last[end + 1] is None and (start == 0 or last[start] is not None) and self.edges(token):
                if start == 0 or self.beside(last[start], token):
                    last[end + 1] = token
        ids, at = [], len(word)
        while at:
            ids.append(self.id[last[at]])
            at -= len(last[at])
        return ids[::-1]

    def _words(self, words: list[str]) -> tuple[bytes, str]:
        """Ids and decoded form of words, given in the vocabulary's byte letters or remembered."""
        try:
            found = [self.known[w] for w in words]
        except KeyError:
            if len(self.known) > WORDS_KEPT:
                self.known = {}
            for w in words:
                if w not in self.known:
                    ids = [i for part, _ in self.library.pre_tokenizer.pre_tokenize_str(w) for i in self.word(part)]
                    self.known[w] = np.array(ids, "<i4").tobytes(), "".join(" " + self.token[i] for i in ids)
            found = [self.known[w] for w in words]
        return b"".join([x[0] for x in found]), "".join([x[1] for x in found])

    def encode(self, text: str) -> tuple[bytes, str]:
        """A text's ids as 32-bit integers, and its decoded form.

        Printable Latin text is lower-cased and split here; any other goes
        through the tokenizer's own normaliser first, between its special tokens.
        """
        if (text.isascii() or max(text) < LATIN_END) and text.replace("\n", " ").isprintable() and not any(s in text for s in self.special):
            ids, decoded = self._words(self.split.findall(text.lower()))
            return ids, decoded[1:]
        ids, decoded = b"", ""
        while text:
            at, special = min(((i, s) for s in self.special if (i := text.find(s)) >= 0), default=(len(text), ""))
            plain = self.library.normalizer.normalize_str(text[:at])
            for part in (self._words(self.split.findall(plain)), (np.array([self.special[special]], "<i4").tobytes(), " " + special) if special else (b"", "")):
                ids, decoded = ids + part[0], decoded + part[1]
            text = text[at + len(special) :]
        return ids, decoded[1:]


def encode_decode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids array<int>, decoded string) of every whole text.

    ``tokenizer_json`` describes a lower-casing BPE tokenizer that finds its
    words by a pattern and has no decoder of its own, so that decoding joins
    the tokens by spaces. A null text counts as empty: no ids and an
    empty string. Repeated rows are kept; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PrefixBpe(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                found = [coder.encode(x or "") for x in rows.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(x[0]) // 4 for x in found)]).astype("i4")
                ids = np.frombuffer(b"".join([x[0] for x in found]), "<i4")
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pa.array([x[1] for x in found], pa.string())],
                    names=schema.names,
                )

    return docs.select(id_col, text_col).mapInArrow(run, schema)
