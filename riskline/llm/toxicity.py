"""Toxicity: undo disguised spelling, then score the restored text.

Writers hide insults behind look-alike characters, spaced-out letters and repeated
letters. Such strings are read as a noisy channel: each spans a lattice of possible
letters, and a Viterbi search under a character model of the whole corpus picks the
likeliest word. The restored text is scored by words and word beginnings that labelled
toxic texts use more than clean ones.
"""

from __future__ import annotations

import re
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.texts import (
    ALNUM,
    BYTE_VALUES,
    Words,
    map_texts,
    range_hashes,
    read_table,
    stored,
    utf8_buffer,
)

THRESHOLD = 0.7
#: Labelled texts that the classifier is fitted on, chosen by hash where there are more.
TRAINING_TEXTS = 20_000
#: Terms that the classifier keeps, the most telling first.
MAX_TERMS = 100_000
#: Lengths in bytes of the word beginnings that count as terms beside whole words.
STEMS = (4, 5, 6)

#: Letters that a look-alike character can stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t"}
_ODD = "".join(map(re.escape, LOOKALIKES))
#: Strings worth decoding: letters spelled out, letters beside look-alikes, repeated letters.
DISGUISED = re.compile(
    rf"(?<![^\W_])[A-Za-z{_ODD}](?:[\x20.*_-]{{1,3}}[A-Za-z{_ODD}]){{3,}}(?![^\W_])"
    rf"|(?<![A-Za-z{_ODD}])[A-Za-z{_ODD}]*(?:[A-Za-z][{_ODD}]|[{_ODD}][A-Za-z]|([A-Za-z])\1)[A-Za-z{_ODD}]*")
_ANY_LETTER = re.compile("[A-Za-z]")
#: Log probability of leaving a look-alike or a separator unread, and of reading a double letter as one.
_DROPPED, _HALVED = log(0.02), log(0.01)
_LETTER = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256)])
_CODES = {chr(96 + i): i for i in range(1, 27)}


def character_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probabilities of a letter after two others, counted over every text (0: outside words, 27: not a-z)."""
    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        data, _ = utf8_buffer(texts)
        codes = _LETTER[np.concatenate([[32, 32], data, [32]])]
        counts = np.bincount(codes[:-2] * 784 + codes[1:-1] * 28 + codes[2:], minlength=28**3)
        seen = np.flatnonzero(counts)
        pairs = pa.StructArray.from_arrays([pa.array(seen), pa.array(counts[seen])], ["at", "n"])
        return {"counts": pa.ListArray.from_arrays(pa.array([0] + [len(seen)] * len(texts), pa.int32()), pairs)}

    counts = map_texts(docs.select(text), "counts array<struct<at:bigint,n:bigint>>", compute, text, drop_text=True)
    rows = counts.select(F.explode("counts").alias("c")).groupBy("c.at").agg(F.sum("c.n")).collect()
    table = np.full(28**3, 0.1)
    for at, n in rows:
        table[at] += n
    table = table.reshape(28, 28, 28)
    return np.log(table / table.sum(axis=2, keepdims=True))


class Restorer:
    """Reads disguised strings under a character model."""

    def __init__(self, model: np.ndarray) -> None:
        self.table, self.model = model, model.tolist()
        self.known: dict[str, str] = {}

    def decode(self, token: str) -> str:
        """The likeliest word behind a disguised string, letters in lower case."""
        runs = [(m[1], len(m[0])) for m in re.finditer(r"(.)\1*", token.lower(), re.DOTALL)]
        spelled = not token.isalnum() and re.fullmatch(r"[^\x20.*_-](?:[\x20.*_-]{1,3}[^\x20.*_-])+", token)
        best = {(0, 0): (0.0, "")}
        for place, (char, times) in enumerate(runs, 1):
            letters = char if char in _CODES else LOOKALIKES.get(char)
            if letters:
                options = [(c, _HALVED if times == 2 else 0.0) for c in letters]
                options += [(c * 2, 0.0) for c in letters if times > 1]
                # an exclamation mark after a word is mostly just that
                options += [("", 0.0 if char == "!" and place == len(runs) else _DROPPED * times)] if char in LOOKALIKES else []
            else:
                options = [("", 0.0 if spelled else _DROPPED)]
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, word) in best.items():
                for read, cost in options:
                    x, y, total = a, b, score + cost
                    for c in read:
                        total += self.model[x][y][_CODES[c]]
                        x, y = y, _CODES[c]
                    if (x, y) not in reached or reached[x, y][0] < total:
                        reached[x, y] = (total, (word, read))
            best = reached
        score, path = max((s + self.model[a][b][0], p) for (a, b), (s, p) in best.items())
        word = []
        while path:
            path, last = path
            word.append(last)
        return "".join(reversed(word))

    def _replace(self, match: re.Match) -> str:
        token = match[0]
        if not _ANY_LETTER.search(token):
            return token
        if len(token) > 64:
            return self.decode(token)
        if token not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            word = self.decode(token)
            self.known[token] = token if word == token.lower() else word
        return self.known[token]

    def restore(self, text: str) -> str:
        """``text`` with its disguised strings replaced by what they hide."""
        return DISGUISED.sub(self._replace, text)

    def _doubled(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Places of double letters that the model reads as one; the letters beside them decide that alone."""
        code = np.concatenate([[0], np.where(_LETTER[data] < 27, _LETTER[data], 0), [0]])
        edge = np.zeros(len(data) + 1, bool)
        edge[rows] = True
        at = np.flatnonzero((code[1:-2] == code[2:-1]) & (code[1:-2] > 0))
        before, letter, after = np.where(edge[at], 0, code[at]), code[at + 1], np.where(edge[at + 2], 0, code[at + 3])
        both = self.table[before, letter, letter] + self.table[letter, letter, after]
        return at[_HALVED + self.table[before, letter, after] >= both]

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Every text restored. Only what can hold a disguised string is searched for one."""
        data, rows = utf8_buffer(texts)
        if len(data) < 3:
            return texts
        code = _LETTER[data]
        letter, odd, mark = (code > 0) & (code < 27), _IS_ODD[data], _IS_MARK[data]
        low = data | 32
        thrice = np.flatnonzero((low[2:] == low[1:-1]) & (low[1:-1] == low[:-2]) & letter[2:])
        mixed = np.flatnonzero((letter[:-1] & odd[1:]) | (odd[:-1] & letter[1:]))
        solid = np.flatnonzero(~mark)
        read, gap = (letter | odd)[solid], np.diff(solid)
        pairs = read[:-1] & read[1:] & (gap > 1) & (gap < 5)
        spelled = solid[np.flatnonzero(pairs[:-2] & pairs[1:-1] & pairs[2:])]
        whole = set((np.searchsorted(rows, spelled, side="right") - 1).tolist())
        out, changed = texts.to_pylist(), False
        for i in whole:
            restored = self.restore(out[i])
            changed |= restored != out[i]
            out[i] = restored
        # elsewhere a disguised string lies between two white-space characters
        hits = np.concatenate([thrice, mixed, self._doubled(data, rows)])
        bounds = np.sort(np.concatenate([np.flatnonzero(_IS_SPACE[data]), rows]))
        at = np.unique(np.searchsorted(bounds, hits, side="right"))
        row = np.searchsorted(rows, bounds[at - 1], side="right") - 1
        edits: dict[int, list[tuple[int, int, bytes]]] = {}
        for r, a, b in zip(row.tolist(), bounds[at - 1].tolist(), bounds[at].tolist()):
            if r not in whole:
                token = data[a:b].tobytes()
                restored = self.restore(token.decode()).encode()
                if restored != token:
                    edits.setdefault(r, []).append((a, b, restored))
        for r, parts in edits.items():
            pieces, low = [], int(rows[r])
            for a, b, restored in parts:
                pieces += [data[low:a].tobytes(), restored]
                low = b
            out[r] = (b"".join(pieces) + data[low:rows[r + 1]].tobytes()).decode()
        return pa.array(out, pa.string()) if changed or edits else texts


_IS_ODD = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_IS_MARK = np.isin(np.arange(256), [ord(c) for c in " .*_-"])


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Row, word number and hash of every term of the texts: each word, and its beginnings; words in all."""
    words = Words(texts, ALNUM)
    values, row, number = BYTE_VALUES[words.buffer], words.row(), np.arange(len(words))
    hashes = [range_hashes(values, words.start, words.end)]
    rows, numbers = [row], [number]
    for size in STEMS:
        longer = np.flatnonzero(words.length > size)
        hashes.append(range_hashes(values, words.start[longer], words.start[longer] + size) + np.uint64(size))
        rows.append(row[longer])
        numbers.append(number[longer])
    return np.concatenate(rows), np.concatenate(numbers), np.concatenate(hashes).view(np.int64), words.count


def _lean(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Cautious log odds that a term marks a toxic text: its estimate less one standard error."""
    toxic, clean = np.maximum(toxic, 0) + 0.5, np.maximum(clean, 0) + 0.5
    return np.log(toxic / (totals[0] + 1)) - np.log(clean / (totals[1] + 1)) - np.sqrt(1 / toxic + 1 / clean)


class Lexicon:
    """Terms with the number of labelled toxic and clean texts that hold them."""

    def __init__(self, rows: list, totals: tuple[int, int]) -> None:
        table = np.array(rows, np.int64).reshape(-1, 3)
        table = table[np.argsort(table[:, 0])]
        self.terms, toxic, clean = table.T
        self.lean = {None: _lean(toxic, clean, totals),  # for a text of its own label, without that text itself
                     1: _lean(toxic - 1, clean, (totals[0] - 1, totals[1])),
                     0: _lean(toxic, clean - 1, (totals[0], totals[1] - 1))}
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.terms & 0xFFFFF] = True

    def evidence(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Per text: its three most telling words, their sum over all words, and the log of its length."""
        rows, words, hashes, count = _terms(texts)
        near = np.flatnonzero(self.maybe[hashes & 0xFFFFF])
        out = np.zeros((len(texts), 5))
        out[:, 4] = np.log1p(count)
        if not len(self.terms):
            return out
        at = np.minimum(np.searchsorted(self.terms, hashes[near]), len(self.terms) - 1)
        hit = self.terms[at] == hashes[near]
        near, at = near[hit], at[hit]
        if labels is None:
            lean = self.lean[None][at]
        else:
            lean = np.where(labels[rows[near]] == 1, self.lean[1][at], self.lean[0][at])
        near, lean = near[lean > 0], lean[lean > 0]
        order = np.lexsort((-lean, words[near]))
        near, lean = near[order], lean[order]
        first = np.diff(words[near], prepend=-1) != 0
        row, lean = rows[near][first], lean[first]
        order = np.lexsort((-lean, row))
        row, lean = row[order], lean[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        for k in range(3):
            out[row[place == k], k] = lean[place == k]
        out[:, 3] = np.log1p(np.bincount(row, lean, len(texts)))
        return out


def _logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a penalised logistic regression, intercept first, by Newton's method."""
    x = np.hstack([np.ones((len(inputs), 1)), inputs])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-6] + [penalty] * inputs.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


class ToxicityModel:
    """A character model, a lexicon and the weights of its evidence."""

    def __init__(self, restorer: Restorer, lexicon: Lexicon, weights: np.ndarray) -> None:
        self.restorer, self.lexicon, self.weights = restorer, lexicon, weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        total = self.lexicon.evidence(self.restorer.restore_all(texts)) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text",
                 max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from ``labelled`` (``text``, ``toxic`` 0 or 1), its character model from all of ``docs``.

    Of more than ``max_texts`` labelled texts those with the least hashes are used. The weights
    are fitted on evidence that leaves each text's own counts out, so that rare words of one
    toxic text do not look telling. With one label only, every text gets that label's share.
    """
    restorer = docs.sparkSession.sparkContext.broadcast(Restorer(character_model(docs, text)))
    rows = labelled.select(F.col("toxic").cast("int").alias("toxic"), "text").where("toxic in (0, 1)")

    def count(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        row, _, hashes, _ = _terms(restorer.value.restore_all(texts))
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        new = (np.diff(row, prepend=-1) != 0) | (np.diff(hashes, prepend=0) != 0)
        row, hashes = row[new], hashes[new]
        return {"terms": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
                                                  pa.array(hashes))}

    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    sizes = (totals.get(1, 0), totals.get(0, 0))
    terms = map_texts(rows, "terms array<bigint>", count, drop_text=True)
    counts = terms.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where("toxic > 1")
    odds = F.log((F.col("toxic") + 0.5) / (sizes[0] + 1.0)) - F.log((F.col("clean") + 0.5) / (sizes[1] + 1.0))
    telling = counts.where(odds > 0).orderBy(F.desc(odds), "term").limit(MAX_TERMS).collect()
    lexicon = Lexicon([tuple(r) for r in telling], sizes)
    if not all(sizes):
        share = (sizes[0] + 1e-9) / (sum(sizes) + 2e-9) if sum(sizes) else 0.0
        return ToxicityModel(restorer.value, lexicon, np.array([-30.0 if share < 0.5 else 30.0, 0, 0, 0, 0, 0]))
    sent = docs.sparkSession.sparkContext.broadcast(lexicon)

    def weigh(batch: pa.RecordBatch, texts: pa.Array) -> dict:
        labels = batch.column(0).to_numpy(zero_copy_only=False)
        found = sent.value.evidence(restorer.value.restore_all(texts), labels)
        return {"evidence": pa.array(list(found), pa.list_(pa.float64()))}

    sample = map_texts(rows, "evidence array<double>", weigh, drop_text=True).collect()
    weights = _logistic(np.array([r["evidence"] for r in sample]), np.array([r["toxic"] for r in sample]))
    return ToxicityModel(restorer.value, lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD,
                   drop_text: bool = False) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from ``threshold`` on.

    Null and empty texts are scored as texts without evidence. Columns of ``docs`` named like
    the new ones are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        scores = sent.value.score(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}

    return map_texts(docs, "score double, predicted int", compute, text, drop_text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """A model from the labels (``doc_id``, ``toxic``) of documents that are not held out."""
    usable = labels.where(~held_out()).where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = stored(usable.orderBy(F.xxhash64("doc_id")).limit(max_texts), "toxicity_labels")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    return fit_toxicity(docs, stored(texts, "toxicity_texts"), max_texts=max_texts)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, drop_text=True).select("doc_id", held_out().alias("held_out"), "score", "predicted")
