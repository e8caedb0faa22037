"""Language identification by a linear-chain conditional random field over words.

Character n-grams, word beginnings and endings, and whole words vote for each word's
language; learned transitions carry it from word to word, so that passages in another
language are labelled as such. Forward-backward gives each word's probabilities, and a
text gets the language with most of its letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.llm.texts import (
    ALNUM,
    BYTE_VALUES,
    Words,
    map_texts,
    range_hashes,
    read_table,
    utf8_buffer,
)

#: Texts of each language that the model is fitted on, about; chosen by a hash of the text.
TRAINING_TEXTS = 120
#: Longer texts are not used for fitting.
TRAINING_BYTES = 20_000
#: Words after which the training sequences may switch to another language.
SWITCH = 25
FEATURES = 1 << 17
UNKNOWN = "und"
_BLOCK = 64
_LETTER = regex.compile(r"\p{L}")
_ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])


def _slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint64(kind * 0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(47)).astype(np.int64)


def word_features(words: Words) -> list[np.ndarray]:
    """Features with one value a word: the whole word, its first and its last three bytes."""
    values = BYTE_VALUES[words.buffer]
    head, tail = np.minimum(words.start + 3, words.end), np.maximum(words.end - 3, words.start)
    return [_slots(range_hashes(values, a, b), kind) for kind, (a, b) in
            enumerate([(words.start, words.end), (words.start, head), (tail, words.end)])]


def gram_features(words: Words) -> np.ndarray:
    """The three-byte n-gram that ends at each byte of the buffer, spaces between words included."""
    data = np.concatenate([[32, 32], words.buffer, [32]]).astype(np.uint64)
    return _slots(data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:], 3)


class Chain:
    """Sequences of words cut into blocks, over which forward-backward runs side by side."""

    def __init__(self, first: np.ndarray) -> None:
        count = np.diff(first)
        blocks = -(-count // _BLOCK)
        self.start = np.repeat(first[:-1], blocks)
        before = np.cumsum(blocks) - blocks
        self.place = np.arange(len(self.start)) - np.repeat(before, blocks)
        self.start = self.start + self.place * _BLOCK
        self.size = np.minimum(_BLOCK, np.repeat(first[1:], blocks) - self.start)
        self.before, self.blocks, self.words = before[blocks > 0], blocks[blocks > 0], int(first[-1])

    def run(self, votes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward messages of each word, scaled; ``votes`` and ``moves`` are positive."""
        n, labels = len(self.start), votes.shape[1]
        forward, backward = np.ones((self.words, labels)), np.ones((self.words, labels))
        if not n:
            return forward, backward
        through = np.broadcast_to(np.eye(labels), (n, labels, labels)).copy()
        for t in range(int(self.size.max())):
            on = np.flatnonzero(self.size > t)
            step = (through[on].reshape(-1, labels) @ moves).reshape(-1, labels, labels)
            step *= votes[self.start[on] + t][:, None, :]
            through[on] = step / step.sum(axis=(1, 2), keepdims=True)
        enter, leave = np.full((n, labels), 1 / labels), np.full((n, labels), 1 / labels)
        for k in range(1, int(self.blocks.max())):
            at = self.before[self.blocks > k] + k
            step = np.einsum("bi,bij->bj", enter[at - 1], through[at - 1])
            enter[at] = step / step.sum(axis=1, keepdims=True)
            at = (self.before + self.blocks)[self.blocks > k] - k - 1
            step = np.einsum("bij,bj->bi", through[at + 1], leave[at + 1])
            leave[at] = step / step.sum(axis=1, keepdims=True)
        for t in range(int(self.size.max())):
            on = np.flatnonzero(self.size > t)
            at = self.start[on] + t
            enter[on] = (enter[on] @ moves) * votes[at]
            enter[on] /= enter[on].sum(axis=1, keepdims=True)
            forward[at] = enter[on]
            at = self.start[on] + self.size[on] - 1 - t
            backward[at] = leave[on]
            leave[on] = (votes[at] * leave[on]) @ moves.T
            leave[on] /= leave[on].sum(axis=1, keepdims=True)
        return forward, backward


class LanguageModel:
    """Feature weights and transitions of the field."""

    def __init__(self, languages: list[str]) -> None:
        self.languages = languages
        n = max(len(languages), 1)
        self.weights = np.zeros((n, FEATURES), np.float32)
        self.moves = np.where(np.eye(n, dtype=bool), 2.0, 0.0)

    def votes(self, words: Words) -> np.ndarray:
        """Positive votes of each word's features for each language, the largest 1."""
        singles, grams = word_features(words), gram_features(words)
        total = np.zeros((len(words), len(self.weights)), np.float32)
        for label, weights in enumerate(self.weights if len(words) else []):
            # words stand one after another in the buffer, so each ends where the next begins
            total[:, label] = np.add.reduceat(weights[grams], words.start)
            for feature in singles:
                total[:, label] += weights[feature]
        return np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -30), dtype=np.float64)

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Probability of each language for each word."""
        forward, backward = Chain(words.first).run(self.votes(words), np.exp(self.moves))
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language of each text and its share of the letters; ``und`` without letters."""
        words = Words(texts, ALNUM)
        data, rows = utf8_buffer(texts)
        letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data])])
        known = letters[rows[1:]] > letters[rows[:-1]]
        for i in np.flatnonzero(~known & (np.diff(rows) > 0)).tolist():
            known[i] = bool(_LETTER.search(texts[i].as_py()))
        known &= bool(self.languages)
        share = self.word_probabilities(words) * words.length[:, None]
        total = np.concatenate([np.zeros((1, share.shape[1])), np.cumsum(share, axis=0)])
        total = total[words.first[1:]] - total[words.first[:-1]]
        best = total.argmax(axis=1)
        score = total.max(axis=1) / np.maximum(total.sum(axis=1), 1e-9)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, np.clip(score, 0, 1), 0.0)

    def fit(self, texts: list[str], labels: list[int], steps: int = 25, rate: float = 0.5, penalty: float = 1e-4) -> None:
        """Raise the likelihood of the labels of code-switched sequences built from ``texts``.

        The texts are cut into runs of ``SWITCH`` words, which are shuffled and joined ten at a
        time. The steps follow the gradient, scaled for each weight by its past ones.
        """
        pieces, order = [], np.random.default_rng(5)
        for text, label in zip(texts, labels):
            words = text.split()
            pieces += [(" ".join(words[i:i + SWITCH]), label) for i in range(0, len(words), SWITCH)]
        pieces = [pieces[i] for i in order.permutation(len(pieces))]
        runs = Words(pa.array([p for p, _ in pieces], pa.string()), ALNUM)
        truth = np.repeat([label for _, label in pieces], runs.count)
        words = Words(pa.array([" ".join(p for p, _ in pieces[i:i + 10]) for i in range(0, len(pieces), 10)], pa.string()), ALNUM)
        if not len(words):
            return
        want = np.eye(len(self.languages))[truth]
        singles, grams = word_features(words), gram_features(words)
        spread = np.diff(words.start, append=len(grams))
        inner = np.ones(len(words), bool)
        inner[words.first[:-1][words.count > 0]] = False
        inner = np.flatnonzero(inner)
        chain, past, past_moves = Chain(words.first), np.full(self.weights.shape, 1e-8), np.full(self.moves.shape, 1e-8)
        pairs = want[inner - 1].T @ want[inner]
        for _ in range(steps):
            votes, moves = self.votes(words), np.exp(self.moves)
            forward, backward = chain.run(votes, moves)
            both = forward * backward
            error = want - both / both.sum(axis=1, keepdims=True)
            gradient = np.empty(self.weights.shape)
            for label in range(len(self.languages)):
                gradient[label] = sum(np.bincount(f, error[:, label], FEATURES) for f in singles)
                gradient[label] += np.bincount(grams, np.repeat(error[:, label], spread), FEATURES)
            gradient = gradient / len(words) - penalty * self.weights
            steps_taken = forward[inner - 1][:, :, None] * moves * (votes * backward)[inner][:, None, :]
            expected = (steps_taken / steps_taken.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            change = (pairs - expected) / len(words)
            past += gradient**2
            past_moves += change**2
            self.weights += (rate * gradient / np.sqrt(past)).astype(np.float32)
            self.moves += rate * change / np.sqrt(past_moves)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  texts: int = TRAINING_TEXTS, max_bytes: int = TRAINING_BYTES) -> LanguageModel:
    """A model of the languages in ``labelled``, from about ``texts`` different texts of each.

    Rows without a language or without text are not used. A text of more than ``max_bytes`` lends
    a passage of at most that size, from a place that its hash picks.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    languages = sorted(counts)
    model = LanguageModel(languages)
    if not languages:
        return model
    rates = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, texts / counts[name]))])
    draw = F.pmod(F.xxhash64(F.lit("language"), "text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw < rates[F.col("lang")]).dropDuplicates(["lang", "hash"])
    size = max(1, max_bytes // 4)  # a character has at most four bytes
    place = F.pmod("hash", F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int") + 1
    passage = F.when(F.octet_length("text") > max_bytes, F.substring("text", place, F.lit(size))).otherwise(F.col("text"))
    drawn = drawn.withColumn("text", passage)
    drawn = drawn.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    sample = drawn.where(F.col("place") <= 2 * texts).orderBy("hash", "lang").collect()
    model.fit([r["text"] for r in sample], [languages.index(r["lang"]) for r in sample])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", drop_text: bool = False) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's letters in that language.

    Null texts and texts without a letter get ``und`` and zero, as does every text where the
    model knows no language. Columns of ``docs`` named like the new ones are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(_: pa.RecordBatch, texts: pa.Array) -> dict:
        names, scores = sent.value.predict(texts)
        return {"lang_pred": pa.array(names, pa.string()), "score": scores}

    return map_texts(docs, "lang_pred string, score double", compute, text, drop_text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's language is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model, drop_text=True)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
