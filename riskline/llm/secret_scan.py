"""Secret scans: credential patterns, and strings that compression cannot explain.

Besides three patterns, strings after a sensitive word are weighed by the bytes they
add to the compressed text before them. The compressor is primed with the words and
identifiers that recur in the corpus, so that language, names and known constants cost
little and random material costs its full length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.texts import BYTE_VALUES, Words, count_kind, map_texts, range_hashes, read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = ("secret", "token", "passw", "pwd", "key", "auth", "bearer", "credential", "private")
_REST_OF_NAME = re.compile(r"[A-Za-z_-]{0,40}")
_STRING = re.compile(r"""[^\s"'`]+""")
#: Least length of a weighed string.
LEAST = 8
#: Characters before a string that count as its context.
CONTEXT = 200
#: Characters after a sensitive word in which a string is a candidate.
NEAR = 40
#: Least number of compressed bytes that each character of a reported string adds.
NOVELTY = 0.7
#: Size of the compressor's dictionary, filled with the most frequent words and identifiers.
DICTIONARY_BYTES = 64 << 10
#: Longest word of the dictionary, in bytes.
LONGEST = 128
_IN_NAMES = np.array([b >= 128 or chr(b).isalnum() or chr(b) in "_-+/" for b in range(256)])
#: Follows each string when it is weighed, since the compressor finds no repetition in the last bytes of its input.
_TAIL = b"\n0123456789 end\n"
KINDS = ("assign", "access", "hex", "novel")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def _sensitive_ends(lowered: str | bytes) -> list[int]:
    """Where the sensitive words of a lower-case text end; plain searches are ten times as fast as one pattern."""
    ends = []
    for word in SENSITIVE if isinstance(lowered, str) else [w.encode() for w in SENSITIVE]:
        at = lowered.find(word)
        while at >= 0:
            ends.append(at + len(word))
            at = lowered.find(word, ends[-1])
    return sorted(ends)


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the strings, free of white space and quotes, that follow a sensitive word.

    Right after the word, or after a colon or the like, any string counts; further on only
    those with both a letter and a digit. Punctuation around a string is not part of it.
    """
    done = 0
    # the dotted capital I is the one letter that grows in lower case
    for at in _sensitive_ends(text.replace("\u0130", "I").lower()):
        limit, direct = at + NEAR, True
        if done >= limit:
            continue
        for m in _STRING.finditer(text, max(done, _REST_OF_NAME.match(text, at).end()), limit):
            end = m.end() if m.end() < limit else _STRING.match(text, m.start()).end()
            whole = text[m.start():end]
            bare = whole.lstrip(":=([{<>,.;")
            start, bare = end - len(bare), bare.rstrip(".,:;)]}>")
            if len(bare) >= LEAST and (direct or re.search("[0-9]", bare) and re.search("[A-Za-z]", bare)):
                yield start, start + len(bare)
                done = end
            direct = direct and not bare


def _names(texts: pa.Array) -> pa.StructArray:
    """The longer words of some texts, with a bit set for each passage before them and their number.

    Words near a sensitive one are left out, so a secret stays unknown however often it is used.
    """
    words = Words(texts, _IN_NAMES, lower=False)
    body = words.buffer.tobytes()
    hits = np.array([-NEAR - 1, *_sensitive_ends(body.lower())])
    last = hits[np.searchsorted(hits, words.start, "right") - 1]
    row = words.row()
    apart = (words.start - last > NEAR) | (last < words.start[words.first[row]])
    size = words.end - words.start
    chosen = np.flatnonzero(apart & (size >= LEAST) & (size <= LONGEST))
    values, start, end = BYTE_VALUES[words.buffer], words.start[chosen], words.end[chosen]
    before = words.start[np.maximum(chosen - 2, words.first[row[chosen]])]
    passages = np.uint64(1) << (range_hashes(values, before, start) >> np.uint64(58))
    names = range_hashes(values, start, end)
    order = np.argsort(names, kind="stable")
    first = np.flatnonzero(np.diff(names[order], prepend=~names[order[:1]]))
    seen = (np.bitwise_or.reduceat(passages[order], first) if len(first) else passages).view(np.int64)
    uses = np.diff(np.append(first, len(order)))
    found = [body[a:b] for a, b in zip(start[order[first]].tolist(), end[order[first]].tolist())]
    return pa.StructArray.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(seen), pa.array(uses, pa.int64())],
                                      names=["name", "passages", "uses"])


def identifier_dictionary(docs: DataFrame, text: str = "text", size: int = DICTIONARY_BYTES) -> bytes:
    """The longer words that follow most different passages, up to ``size`` bytes, the most frequent last.

    Passages are told apart by 64 bits for each word, so copies of a text count once; words with
    equally many bits are ranked by their uses.
    """
    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        # counted for all rows of a slice together, and handed on with its first row
        names = _names(texts)
        return {"names": pa.ListArray.from_arrays(pa.array([0] + [len(names)] * len(texts), pa.int32()), names)}

    names = map_texts(docs.select(text), "names array<struct<name:string,passages:bigint,uses:bigint>>", compute, text, drop_text=True)
    counts = names.select(F.inline("names")).groupBy("name").agg(
        F.bit_count(F.bit_or("passages")).alias("passages"), F.sum("uses").alias("uses")).where("passages > 2")
    rows = counts.orderBy(F.desc("passages"), F.desc("uses"), "name").limit(size // (LEAST + 1)).collect()
    kept, total = [], 0
    for row in rows:
        total += len(row["name"].encode()) + 1
        if total > size:
            break
        kept.append(row["name"])
    return "\n".join(reversed(kept)).encode()


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of what the three patterns find."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


class Novelty:
    """Compressed bytes that a string adds after its context."""

    def __init__(self, dictionary: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters(window_log=18, hash_log=17, chain_log=17, search_log=6, min_match=4,
                                                       strategy=zstandard.STRATEGY_LAZY2)
        primed = {}
        if len(dictionary) >= 8:
            primed["dict_data"] = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            primed["dict_data"].precompute_compress(compression_params=settings)
        self.compressor = zstandard.ZstdCompressor(compression_params=settings, **primed)

    def _size(self, text: str) -> int:
        return len(self.compressor.compress(text.encode() + _TAIL))

    def spans(self, text: str, known: list[tuple[int, str, int]], novelty: float) -> list[tuple[int, str, int]]:
        """Strings after a sensitive word that none of the known spans touches and nothing explains.

        A string reported once is reported again where it recurs. ``known`` is sorted by start.
        """
        found, new, at, covered = [], set(), 0, 0
        for start, end in _candidates(text):
            while at < len(known) and known[at][0] < end:
                covered = max(covered, known[at][2])
                at += 1
            if covered > start:
                continue
            before, string = text[max(0, start - CONTEXT):start], text[start:end]
            if string in new or self._size(before + string) - self._size(before) >= novelty * len(string):
                new.add(string)
                found.append((start, "novel", end))
        return found


def joined(spans: list[tuple[int, str, int]]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def span_array(rows: list[list[tuple[int, str, int]]]) -> pa.Array:
    """Spans as an Arrow array of structs."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array([[{"kind": k, "start": a, "end": b} for a, k, b in row] for row in rows], kind)


def scan_secrets(docs: DataFrame, text: str = "text", novelty: float = NOVELTY, drop_text: bool = False,
                 dictionary: bytes | None = None) -> DataFrame:
    """``docs`` with ``secrets`` (kind, start, end), ``base_sha256`` and ``spans``.

    ``assign`` is a value given to a name like ``password``, ``access`` an access key id and
    ``hex`` a long hexadecimal string; ``novel`` are other strings whose novelty reaches the
    threshold. Positions are code points, the end exclusive. ``base_sha256`` digests the spans of the
    first three kinds, ``spans`` lists all. The identifier dictionary comes from ``docs`` unless
    given. Null and empty texts hold nothing; columns named like new ones are replaced.
    """
    primed = identifier_dictionary(docs, text) if dictionary is None else dictionary

    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        scorer, rows, digests = Novelty(primed), [], []
        for body in texts.to_pylist():
            base = base_spans(body)
            digests.append(hashlib.sha256(joined(base).encode()).hexdigest())
            more = scorer.spans(body, base, novelty)
            rows.append(sorted(base + more, key=lambda s: (s[0], KINDS.index(s[1]))) if more else base)
        return {"secrets": span_array(rows), "base_sha256": digests, "spans": [joined(r) for r in rows]}

    return map_texts(docs, f"secrets {SPANS}, base_sha256 string, spans string", compute, text, drop_text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), drop_text=True)
    counts = [count_kind("secrets", k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, "base_sha256", "spans")
