import random

import numpy as np
import pyarrow as pa
from samples import SCHEMA, by_id, documents, odd_texts

from riskline.llm.languages import Chain, fit_languages, identify_languages
from riskline.llm.texts import ALNUM, Words

TONGUES = {
    "en": "the and with this that have from they will would there their what which when people water think house".split(),
    "de": "der und nicht mit eine auch sich werden haben über können schon wieder zwischen Häuser Wasser denken".split(),
    "fr": "les des une avec dans pour être cette mais très aussi comme nous vous maison l'eau penser élève où".split(),
}


def passage(rng, lang, size=40):
    return " ".join(rng.choice(TONGUES[lang]) for _ in range(size))


def model_of(spark):
    rng = random.Random(1)
    rows = [(passage(rng, lang), lang) for lang in TONGUES for _ in range(60)] + [(None, "en"), ("what", None)]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_messages_equal_a_step_by_step_pass():
    rng = np.random.default_rng(2)
    first = np.cumsum([0, 0, 5, 1, 200, 64, 0, 65])
    votes, moves = rng.random((first[-1], 3)) + 0.01, rng.random((3, 3)) + 0.1
    forward, backward = Chain(first).run(votes, moves)
    both = forward * backward
    both /= both.sum(axis=1, keepdims=True)
    for a, b in zip(first[:-1], first[1:]):
        f, g = np.full((b - a + 1, 3), 1 / 3), np.full((b - a + 1, 3), 1 / 3)
        for t in range(b - a):
            f[t + 1] = (f[t] @ moves) * votes[a + t]
            f[t + 1] /= f[t + 1].sum()
        for t in range(b - a - 1, 0, -1):
            g[t] = moves @ (votes[a + t] * g[t + 1])
            g[t] /= g[t].sum()
        want = f[1:] * g[1:]
        np.testing.assert_allclose(both[a:b], want / want.sum(axis=1, keepdims=True), rtol=1e-8)


def test_held_out_texts_and_words_of_mixed_texts(spark):
    model, rng = model_of(spark), random.Random(9)
    truth = [rng.choice(list(TONGUES)) for _ in range(120)]
    got = by_id(identify_languages(documents(spark, [passage(rng, lang, 12) for lang in truth]), model))
    assert sum(got[i].lang_pred == lang for i, lang in enumerate(truth)) >= 118
    words = Words(pa.array([f"{passage(rng, 'en', 30)} {passage(rng, 'de', 30)}"]), ALNUM)
    labels = [model.languages[i] for i in model.word_probabilities(words).argmax(axis=1)]
    assert labels[:28] == ["en"] * 28 and labels[-28:] == ["de"] * 28


def test_a_language_of_many_copies_is_learned_from_its_different_texts(spark):
    rng = random.Random(4)
    rows = [(passage(rng, "en"), "en") for _ in range(60)] + [(passage(rng, "de"), "de") for _ in range(10)] * 2000
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    names, _ = model.predict(pa.array([passage(rng, lang, 12) for lang in ["de", "en"] * 20]))
    assert names == ["de", "en"] * 20


def test_a_language_of_long_texts_only_is_learned(spark):
    rng = random.Random(5)
    rows = [(passage(rng, "en"), "en") for _ in range(60)] + [(passage(rng, "de", 5000), "de") for _ in range(60)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    names, _ = model.predict(pa.array([passage(rng, lang, 12) for lang in ["de", "en"] * 20]))
    assert names == ["de", "en"] * 20


def test_odd_rows_and_empty_tables(spark):
    texts = odd_texts() + ["123 456", "— … —", "東京", "٣", "!!!"]
    docs = documents(spark, texts).selectExpr("*", "1 AS SCORE")
    got = by_id(identify_languages(docs, model_of(spark)))
    for i, text in enumerate(texts):
        assert (got[i].lang_pred == "und") == (not any(c.isalpha() for c in text or "")), repr(text)[:50]
        assert 0 <= got[i].score <= 1
    empty = spark.createDataFrame([], SCHEMA)
    assert all(r.lang_pred == "und" for r in identify_languages(docs, fit_languages(empty)).collect())
    assert identify_languages(empty, model_of(spark)).count() == 0
