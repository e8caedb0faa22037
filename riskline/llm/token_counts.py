"""Token counts of a byte-level BPE vocabulary, by rank-synchronous merging.

Distinct pre-tokens of a slice of texts are held as one ragged numpy array. In
each step every sequence merges all places of its own lowest-ranked pair at once,
until no pair is left; the surviving symbols are counted.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from riskline.llm.texts import map_texts, read_table

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that another white-space character precedes and follows.
INNER_SPACE = regex.compile(r"\s \s")
VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Strings whose counts a worker remembers between slices.
REMEMBERED = 1_000_000
_NONE = np.iinfo(np.int32).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    letters = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [letters[b] for b in range(256)]


class Merges:
    """A vocabulary's merges as arrays, with a memory of counted pre-tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.size = max(vocabulary.values()) + 1
        self.bytes = np.array([vocabulary[x] for x in _byte_letters()], np.int64)
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.special = [t["content"] for t in content.get("added_tokens", [])]
        #: Counts of strings, and of strings with a space before them.
        self.known: dict[str, int] = {}
        self.spaced: dict[str, int] = {}

    def count(self, pretokens: list[str]) -> np.ndarray:
        """Symbols left of each non-empty pre-token after all merges."""
        raw = [p.encode() for p in pretokens]
        symbols = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        length = np.array([len(r) for r in raw], np.int64)
        counts, alive = length.copy(), np.arange(len(raw))
        while len(alive):
            first = np.cumsum(length) - length
            last = first + length - 1
            keys = symbols * self.size
            keys[:-1] += symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.where(self.keys[at] == keys, self.ranks[at], _NONE)
            ranks[last] = _NONE
            best = np.minimum.reduceat(ranks, first)
            chosen = (ranks == np.repeat(best, length)) & (ranks != _NONE)
            where = np.flatnonzero(chosen)
            # in a run like "aaaa" neighbouring places overlap: every second one merges
            begins = np.ones(len(where), bool)
            begins[1:] = np.diff(where) > 1
            number = np.arange(len(where))
            where = where[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]
            symbols[where] = self.merged[ranks[where]]
            keep = np.ones(len(symbols), bool)
            keep[where + 1] = False
            length = np.add.reduceat(keep, first, dtype=np.int64)
            counts[alive] = length
            going = (best != _NONE) & (length > 1)
            symbols = symbols[keep & np.repeat(going, last - first + 1)]
            alive, length = alive[going], length[going]
        return counts

    def _learn(self, strings: set[str]) -> None:
        """Remember the token counts of strings, each split into pre-tokens by itself."""
        new = [s for s in strings if s not in self.known]
        split = [PATTERN.findall(s) for s in new]
        distinct = list(set().union(*split))
        counts = dict(zip(distinct, self.count(distinct).tolist())) if distinct else {}
        self.known.update((s, sum(map(counts.__getitem__, pieces))) for s, pieces in zip(new, split))

    def count_texts(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string in a text counts as that one token.

        A pre-token begins at every single space before a word, so texts are cut at spaces and
        the pieces counted once. Texts with a space between other white space are taken whole.
        """
        totals, firsts, pieces = [], [], []
        for text in texts:
            parts = [text]
            for token in self.special:
                if token in text:
                    parts = [piece for part in parts for piece in part.split(token)]
            totals.append(len(parts) - 1)
            if len(parts) > 1 or INNER_SPACE.search(text):
                firsts.append(parts)
                pieces.append([])
            else:
                first, *rest = text.split(" ")
                firsts.append([first])
                pieces.append(rest)
        if len(self.known) + len(self.spaced) > REMEMBERED:
            self.known.clear()
            self.spaced.clear()
        new = [p for p in set().union(*pieces) if p not in self.spaced]
        self._learn({" " + p for p in new}.union(*firsts))
        self.spaced.update((p, self.known[" " + p]) for p in new)
        spaced, known = self.spaced.__getitem__, self.known.__getitem__
        counts = [n + sum(map(known, f)) + sum(map(spaced, p)) for n, f, p in zip(totals, firsts, pieces)]
        for p in new:  # kept in ``spaced``; a whole part may be the same string, so only now
            del self.known[" " + p]
        return counts


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", limit: int = TOKEN_LIMIT,
                 drop_text: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``vocabulary`` is the path of a byte-level BPE tokenizer file on the machine that
    submits the job; its merges are sent to the executors. No special tokens are added.
    Null and empty texts have no tokens. Columns named like the new ones are replaced.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges(vocabulary))

    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        tokens = np.array(merges.value.count_texts(texts.to_pylist()), np.int64)
        return {"n_bytes": pc.binary_length(texts).cast(pa.int64()), "n_tokens": tokens,
                "over_limit": tokens > limit}

    return map_texts(docs, "n_bytes long, n_tokens long, over_limit boolean", compute, text, drop_text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document; the folder of vocabularies is the environment variable TOKENIZER_DIR."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), drop_text=True)
