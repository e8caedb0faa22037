import re
from collections import Counter

from samples import SCHEMA, by_id, documents, odd_texts

from riskline.llm.repetition import score_repetition


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(inside), failed)


def test_figures_equal_a_plain_count(spark):
    texts = odd_texts()
    got = by_id(score_repetition(documents(spark, texts)))
    for i, text in enumerate(texts):
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                row.base_failed) == plain(text), repr(text)[:80]
        assert not (row.base_failed and row.kept)


def test_longer_ngrams_and_lines_reject(spark):
    fresh = " ".join(f"w{i}" for i in range(200))
    passage = " ".join(f"r{i}" for i in range(18))
    texts = [fresh, f"{passage} {fresh} {passage}", "\n".join([fresh[:200], *[f"a{i // 2} b{i // 2}" for i in range(80)]])]
    got = by_id(score_repetition(documents(spark, texts)))
    assert got[0].kept and got[0].ngram_share == 0
    assert not got[1].base_failed and 0.10 < got[1].ngram_share < 0.20
    assert got[1].kept == (got[1].ngram_share <= 0.15)
    assert got[2].line_share > 0.3 and not got[2].kept


def test_clashing_columns_and_empty_table(spark):
    docs = documents(spark, ["some words here"]).selectExpr("*", "'x' AS N_WORDS", "1 AS kept")
    out = score_repetition(docs, drop_text=True)
    assert [c for c in out.columns if c.lower() == "n_words"] == ["n_words"]
    assert by_id(out)[0].n_words == 3
    assert score_repetition(spark.createDataFrame([], SCHEMA)).count() == 0
