"""Quality rules: how much of a text repeats itself.

Rolling hashes of several n-gram lengths mark the characters that stand inside
n-grams found twice or more in their text; hashes of lines do so for lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskline.llm.texts import (
    BYTE_VALUES,
    SPACED,
    Words,
    map_texts,
    range_hashes,
    read_table,
    row_sums,
    utf8_buffer,
)

#: Largest share of a text's word characters inside repeated n-grams, by words in the n-gram.
MAX_NGRAM_SHARE = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
#: Largest share of word characters in lines that repeat an earlier line.
MAX_LINE_SHARE = 0.30
SYMBOLS = "#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_INNER = (np.arange(256) & 0xC0) == 0x80
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "ngram_share double, line_share double, base_failed boolean, kept boolean")


def _repeated(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries have a hash found twice or more in their row."""
    keys = hashes ^ (row.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words stand in a window of ``size`` words that starts at one of ``starts``."""
    steps = np.zeros(total + 1, np.int32)
    steps[starts] += 1
    steps[starts + size] -= 1
    return np.cumsum(steps[:-1]) > 0


def _lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Per row: lines with a word that equal an earlier line, and the bytes of words in them."""
    data, rows = utf8_buffer(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([rows[:-1], breaks + 1]), kind="stable")
    row = np.searchsorted(rows[1:], start, side="right")
    inside = row < len(rows) - 1
    start, row = start[inside], row[inside]
    end = np.minimum(np.concatenate([start[1:], rows[-1:]]), rows[row + 1])
    at_break = (end > start) & (data[np.maximum(end - 1, 0)] == 10) if len(data) else np.zeros(len(start), bool)
    end = end - at_break
    low, high = np.searchsorted(words.source, start), np.searchsorted(words.source, end)
    filled = high > low
    start, end, row, low, high = (x[filled] for x in (start, end, row, low, high))
    if not len(start):
        return np.zeros(len(rows) - 1, np.int64), np.zeros(len(rows) - 1, np.int64)
    keys = range_hashes(BYTE_VALUES[data], start, end) ^ (row.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    chars = np.concatenate([np.zeros(1, np.int64), np.cumsum(words.length)])
    size = np.where(later, chars[high] - chars[low], 0)
    n = len(rows) - 1
    return np.bincount(row, later, n).astype(np.int64), np.bincount(row, size, n).astype(np.int64)


def repetition_columns(texts: pa.Array, max_ngram_share: dict[int, float] = MAX_NGRAM_SHARE,
                       max_line_share: float = MAX_LINE_SHARE) -> dict[str, np.ndarray]:
    """The figures and verdicts of a slice of texts; see ``score_repetition``."""
    words = Words(texts, SPACED, lower=False)
    row, hashes, first = words.row(), words.hashes(), words.first
    data, rows = utf8_buffer(texts)
    in_words = np.maximum(row_sums(words.length, first), 1)
    worst = np.zeros(len(texts))
    failed = np.zeros(len(texts), bool)
    starts, repeats = words.windows(5), np.zeros(len(words), bool)
    for size in sorted({5, *max_ngram_share}):
        starts = starts[starts + size <= first[row[starts] + 1]]
        starts = starts[_repeated(row[starts], range_hashes(hashes, starts, starts + size))]
        covered = _covered(starts, size, len(words))
        if size == 5:
            repeats = covered
        if size in max_ngram_share:
            share = row_sums(np.where(covered, words.length, 0), first) / in_words
            worst = np.maximum(worst, share)
            failed |= share > max_ngram_share[size]
    lines, line_chars = _lines(texts, words)
    line_share = line_chars / in_words
    inner = row_sums(_INNER[data], rows)
    word_bytes = row_sums(words.length, first)
    n_words, n_repeat = words.count, row_sums(repeats, first)
    base = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    return {"n_words": n_words, "word_chars": word_bytes - inner, "n_symbols": row_sums(_SYMBOL[data], rows),
            "n_dup_lines": lines, "n_repeat_words": n_repeat, "ngram_share": worst, "line_share": line_share,
            "base_failed": base, "kept": ~(base | failed | (line_share > max_line_share))}


def score_repetition(docs: DataFrame, text: str = "text", drop_text: bool = False,
                     max_ngram_share: dict[int, float] = MAX_NGRAM_SHARE,
                     max_line_share: float = MAX_LINE_SHARE) -> DataFrame:
    """``docs`` with repetition figures and the verdict ``kept``.

    Words end at ASCII white space. ``n_repeat_words`` counts the words inside 5-word
    windows found twice or more in the text, ``n_dup_lines`` the lines with a word that
    equal an earlier one, ``word_chars`` the code points in words. ``ngram_share`` and
    ``line_share`` are the largest share of word bytes in repeated n-grams and in repeated
    lines. A text fails with fewer than 10 words, with more than 20 % of its words
    repeated, or with a share above its limit. A null or empty text has no words and fails.
    Columns of ``docs`` named like new ones are replaced.
    """
    return map_texts(docs, COLUMNS, lambda _, texts: repetition_columns(texts, max_ngram_share, max_line_share),
                     text, drop_text)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return score_repetition(read_table(spark, data_dir, "documents").select("doc_id", "text"), drop_text=True)
