"""Personal data: patterns for direct identifiers, and terms that give them away.

A term near an identifier can reveal it even after the identifier is gone. Counts over
the whole corpus estimate how much of an identifier's information a nearby term
carries; terms above a threshold are marked and removed wherever they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.secret_scan import SPANS, joined, span_array
from riskline.llm.texts import (
    ALNUM,
    BYTE_VALUES,
    Words,
    count_kind,
    map_texts,
    range_hashes,
    read_table,
    stored,
    utf8_buffer,
)

KINDS = ("email", "ip", "card", "phone", "term")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]{4,}")
_LOWER = {i: i + 32 for i in range(65, 91)}
#: Characters on each side of an identifier whose words count as near it.
NEAR = 60
#: Different texts in which a term must stand near an identifier before it counts.
MIN_CONTEXTS = 5
#: Share of an identifier's information that a term may carry.
MAX_DISCLOSURE = 0.9
_BUCKETS = 1 << 22
#: Numbers in a text's sketch, and the least hashes that each is made of.
_BANDS, _ROWS = 8, 3
_MIXES = np.random.default_rng(11).integers(1, 2**63, (_BANDS, _ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Parts in which the sketches around one term are compared first.
_PARTS = 1000


def _emails(text: str) -> list[tuple[int, str, int]]:
    found, low, at = [], 0, text.find("@")
    while at >= 0:
        start = low + len(text[low:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, "email", match.end()))
        low = match.end() if match else at + 1
        at = text.find("@", low)
    return found


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of email addresses, IP addresses, card numbers and phone numbers."""
    spans = _emails(text)
    if _DIGIT.search(text):
        spans += [(m.start(), "ip", m.end()) for m in _IP.finditer(text)
                  if all(len(p := g.lstrip("0")) < 4 and int(p or 0) <= 255 for g in m.groups())]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(d):
                spans.append((m.start(), "card", m.end()))
        spans += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text)
                  if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def _merged(spans: list[tuple[int, str, int]]) -> list[list[int]]:
    """Start and end of each stretch of text that the sorted spans cover."""
    taken: list[list[int]] = []
    for a, _, b in spans:
        if taken and a <= taken[-1][1]:
            taken[-1][1] = max(b, taken[-1][1])
        else:
            taken.append([a, b])
    return taken


def _is_free(taken: list[list[int]], start: int, end: int) -> bool:
    """Whether no stretch of ``taken`` touches the characters from ``start`` to ``end``."""
    before = bisect_left(taken, [end]) - 1
    return before < 0 or taken[before][1] <= start


def _nearby(text: str, spans: list[tuple[int, str, int]]) -> list[dict]:
    """Words around each identifier that are not part of one, with the identifier."""
    out, taken = [], _merged(spans)
    for start, kind, end in spans:
        low, high = max(0, start - NEAR), min(len(text), end + NEAR)
        words = []
        for m in _TERM.finditer(text, max(0, low - 1), min(len(text), high + 1)):
            if m.start() >= low and m.end() <= high and _is_free(taken, m.start(), m.end()):
                words.append(m[0].translate(_LOWER))
        entity = f"{kind}:{text[start:end]}"
        out += [{"term": w, "entity": entity} for w in words]
    return out


def _sketches(texts: list[str]) -> np.ndarray:
    """A row of numbers for each text: edited copies share some, different texts hardly any.

    Each number joins the least hashes of the text's three-word passages under a few mixes.
    Texts without a letter or digit count as copies of one another.
    """
    words = Words(pa.array(texts, pa.string()), ALNUM)
    last = np.minimum(np.arange(len(words)) + 2, np.repeat(words.first[1:], words.count) - 1)
    passages = range_hashes(BYTE_VALUES[words.buffer], words.start, words.end[last])
    out = np.zeros((len(texts), _BANDS), np.uint64)
    worded = np.flatnonzero(words.count)
    for band, mixes in enumerate(_MIXES if len(worded) else []):
        for mix in mixes:
            least = np.minimum.reduceat(passages * mix, words.first[worded])
            out[worded, band] = (out[worded, band] + least) * mix
    return (out >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _apart(sketches: Column, enough: int) -> Column:
    """Sketches that share no number with one another, up to ``enough`` of them."""
    return F.aggregate(F.array_sort(sketches), F.expr("cast(array() as array<array<int>>)"), lambda kept, new: F.when(
        (F.size(kept) >= enough) | F.exists(kept, lambda old: F.arrays_overlap(old, new)), kept).otherwise(
        F.concat(kept, F.array(new))))


def _key(text: str) -> list[Column]:
    """Two hashes that stand for a text: equal texts have equal spans."""
    return [F.xxhash64(F.col(text)).alias("_k1"), F.xxhash64(F.lit("text"), F.col(text)).alias("_k2")]


def find_identifiers(docs: DataFrame, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with ``personal``, the spans of direct identifiers, ``nearby``, the words around them, and ``sketch``.

    The sketch tells texts with an identifier apart; it is empty for the others.
    """
    near = "array<struct<term:string,entity:string>>"
    kind = pa.list_(pa.struct([("term", pa.string()), ("entity", pa.string())]))

    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        bodies = texts.to_pylist()
        spans = [base_spans(b) for b in bodies]
        sketches = _sketches([b for b, s in zip(bodies, spans) if s])
        first = np.cumsum([0] + [_BANDS * bool(s) for s in spans])
        return {"personal": span_array(spans),
                "sketch": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(sketches.ravel())),
                "nearby": pa.array([_nearby(b, s) if s else [] for b, s in zip(bodies, spans)], kind)}

    return map_texts(docs, f"personal {SPANS}, nearby {near}, sketch array<int>", compute, text, drop_text)


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes() % np.uint64(_BUCKETS)).astype(np.int64)


def _wanted(terms: DataFrame) -> Broadcast:
    """One bit for each of a fixed number of hash buckets, set where it holds a term: what is sent does not grow."""
    hashed = map_texts(terms, "bucket long", lambda _, t: {"bucket": _buckets(Words(t, ALNUM))}, "term")
    used = np.zeros(_BUCKETS, bool)
    used[[r[0] for r in hashed.select("bucket").distinct().collect()]] = True
    return terms.sparkSession.sparkContext.broadcast(np.packbits(used))


def _hits(words: Words, bits: np.ndarray) -> np.ndarray:
    """Numbers of the words whose bucket holds a term."""
    at = _buckets(words)
    return np.flatnonzero((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1)


def _occurrences(docs: DataFrame, text: str, terms: DataFrame) -> DataFrame:
    """``term`` and ``total``: how often each of ``terms`` stands in all texts."""
    wanted = _wanted(terms)

    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        words = Words(texts, ALNUM)
        hits = _hits(words, wanted.value)
        body, first = words.buffer.tobytes(), np.searchsorted(hits, words.first)
        found = pa.array([body[a:b].decode() for a, b in zip(words.start[hits].tolist(), words.end[hits].tolist())], pa.string())
        return {"found": pa.ListArray.from_arrays(pa.array(first, pa.int32()), found)}

    found = map_texts(docs.select(text), "found array<string>", compute, text, drop_text=True)
    counts = found.select(F.explode("found").alias("term")).groupBy("term").agg(F.count("*").alias("total"))
    return counts.join(terms, "term", "left_semi")


def disclosing_terms(found: DataFrame, docs: DataFrame, text: str = "text", min_contexts: int = MIN_CONTEXTS,
                     max_disclosure: float = MAX_DISCLOSURE) -> DataFrame | None:
    """``term``, ``entity`` and ``disclosure`` of the terms that reveal an identifier; None where no term can.

    ``found`` is the result of ``find_identifiers`` over ``docs``. With P(e) the share of nearby
    words that stand near identifier e, and P(e|t) the share of all occurrences of t that do, the
    disclosure is the part of e's information, -log P(e), that t leaves known: 1 where t stands
    near e only, 0 where it says nothing. A term counts from ``min_contexts`` different texts
    on in which it stands near e; copies of one text, edited ones too, prove nothing.
    """
    near = found.select("sketch", F.explode("nearby").alias("n")).select("sketch", "n.*")
    part = F.pmod(F.xxhash64("sketch"), F.lit(_PARTS)).alias("part")
    parts = near.groupBy("term", "entity", part).agg(F.count("*").alias("count"), F.collect_set("sketch").alias("sketches"))
    pairs = parts.select("term", "entity", "count", _apart(F.col("sketches"), min_contexts).alias("sketches")).groupBy(
        "term", "entity").agg(F.sum("count").alias("together"), F.flatten(F.collect_list("sketches")).alias("sketches"))
    pairs = pairs.where(F.size("sketches") >= min_contexts).where(F.size(_apart(F.col("sketches"), min_contexts)) >= min_contexts)
    pairs = stored(pairs.select("term", "entity", "together"), "term_pairs")
    if pairs.isEmpty():
        return None
    entities = near.groupBy("entity").agg(F.count("*").alias("near_entity"))
    total = near.count()
    share = F.least(F.lit(1.0), F.col("together") / F.col("total"))
    prior = F.col("near_entity") / float(total)
    disclosure = F.when(prior < 1, 1 - F.log(share) / F.log(prior)).otherwise(0.0)
    return (pairs.join(_occurrences(docs, text, pairs.select("term").distinct()), "term").join(entities, "entity")
            .select("term", "entity", disclosure.alias("disclosure")).where(F.col("disclosure") >= max_disclosure))


def term_spans(docs: DataFrame, found: DataFrame, text: str = "text", **limits) -> DataFrame | None:
    """Spans of disclosing terms by text (``_k1``, ``_k2``, ``terms``), or None where there are none.

    A term reveals its identifier wherever it stands, so all texts are searched. Words inside an
    identifier are part of that one.
    """
    terms = disclosing_terms(found, docs, text, **limits)
    if terms is None:
        return None
    terms = stored(terms.select("term").distinct(), "disclosing_terms")
    if terms.isEmpty():
        return None
    wanted = _wanted(terms)
    kind = pa.list_(pa.struct([("term", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        words, (data, rows) = Words(texts, ALNUM), utf8_buffer(texts)
        hits, body = _hits(words, wanted.value), words.buffer.tobytes()
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        row = np.searchsorted(words.first, hits, side="right") - 1
        start, end = (chars[at] - chars[rows[row]] for at in (words.source[hits], words.source[hits] + words.length[hits]))
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        taken = {r: _merged(base_spans(texts[r].as_py())) for r in np.unique(row).tolist()}
        for r, a, b, low, high in zip(*(x.tolist() for x in (row, start, end, words.start[hits], words.end[hits]))):
            if _is_free(taken[r], a, b):
                out[r].append({"term": body[low:high].decode(), "start": a, "end": b})
        return {"hits": pa.array(out, kind)}

    hits = map_texts(docs.select(*_key(text), text), "hits array<struct<term:string,start:bigint,end:bigint>>", compute,
                     text, drop_text=True)
    hits = hits.where("size(hits) > 0").dropDuplicates(["_k1", "_k2"]).select("_k1", "_k2", F.explode("hits").alias("h"))
    hits = hits.select("_k1", "_k2", "h.*").join(terms, "term", "left_semi")
    span = F.struct(F.lit("term").alias("kind"), "start", "end")
    return stored(hits.groupBy("_k1", "_k2").agg(F.array_sort(F.collect_set(span)).alias("terms")), "term_spans")


def _with_terms(rows: DataFrame, spans: DataFrame | None) -> DataFrame:
    if spans is None:
        return rows.withColumn("terms", F.expr(f"cast(array() as {SPANS})"))
    rows = rows.join(spans, ["_k1", "_k2"], "left")
    return rows.withColumn("terms", F.coalesce("terms", F.expr(f"cast(array() as {SPANS})")))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``doc_id``, ``personal`` (direct identifiers) and ``terms`` (what gives them away) of every row.

    Spans are (kind, start, end) in code points, the end exclusive. Null and empty texts hold
    nothing; repeated rows stay repeated.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = stored(find_identifiers(docs.select("doc_id", *_key("text"), "text"), drop_text=True), "identifiers")
    return _with_terms(found, term_spans(docs, found, **limits)).select("doc_id", "personal", "terms")


def sanitise(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """``docs`` with every identifier and disclosing term of ``text`` replaced by its kind, like ``[EMAIL]``.

    Columns are as given. Null texts stay null and texts without personal data stay as they are.
    """
    body = docs.select(F.col(text).alias("text"))
    found = stored(find_identifiers(body.select(*_key("text"), "text"), drop_text=True), "identifiers")
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_text"), *_key(text))
    rows = _with_terms(rows, term_spans(body, found, **limits)).select("_row", "_text", "terms")

    def compute(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        clean = []
        for given, terms in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            spans = base_spans(given or "")
            if spans or terms:
                spans = sorted(spans + [(t["start"], t["kind"], t["end"]) for t in terms])
                parts, low = [], 0
                for start, kind, end in spans:
                    if start >= low:
                        parts += [given[low:start], f"[{kind.upper()}]"]
                    low = max(low, end)
                given = "".join(parts) + given[low:]
            clean.append(given)
        return {"_clean": pa.array(clean, pa.string())}

    cleaned = map_texts(rows, "_clean string", compute, "_text")
    return cleaned.select(*[F.col("_clean").alias(c) if c.lower() == text.lower() else F.col("_row")[c].alias(c)
                            for c in docs.columns])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [count_kind("personal", k).alias(f"n_{k}") for k in KINDS[:4]]
    place = {k: i for i, k in enumerate(KINDS)}
    order = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])

    def listed(spans: Column) -> Column:
        keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), order[s["kind"]].alias("order"), s["kind"].alias("kind"), s["end"].alias("end"))))
        return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = listed(F.col("personal"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        listed(F.concat("personal", "terms")).alias("spans"))
