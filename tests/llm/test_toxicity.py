"""Insults and their disguises are invented for the tests."""

import random

from samples import SCHEMA, by_id, documents, odd_texts

from riskline.llm.toxicity import Restorer, character_model, fit_toxicity, score_toxicity

CLEAN = "the river bends past old stone houses where people talk about weather music bread and small boats".split()
TOXIC = ["moron", "idiot", "worthless"]


def texts(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        words = [rng.choice(CLEAN) for _ in range(rng.randrange(5, 60))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC))
        yield " ".join(words), int(i % 4 == 0)


def sample(spark):
    return spark.createDataFrame(list(texts(400, 1)), "text string, toxic int")


def test_disguised_words_are_restored(spark):
    restorer = Restorer(character_model(sample(spark)))
    hidden = {"m0r0n": "moron", "id1ot": "idiot", "i d i o t": "idiot", "w0rthl3$$": "worthless", "idiooooot": "idiot",
              "m.o.r.o.n": "moron", "M 0 R 0 N": "moron"}
    for written, meant in hidden.items():
        assert restorer.restore(f"you {written}, go") == f"you {meant}, go"
    assert restorer.restore("call 555 1234 at 10:30!") == "call 555 1234 at 10:30!"


def test_disguises_at_the_edges_of_words_and_ordinary_words(spark):
    import pyarrow as pa

    lines = ["you stupid ass, what an idiot and scum", "a letter about good books will keep all happy", *CLEAN] * 20
    restorer = Restorer(character_model(spark.createDataFrame([(t,) for t in lines], "text string")))
    hidden = {"a$$": "ass", "a55": "ass", "$7upid": "stupid", "5 c u m": "scum", "1 d i o t": "idiot",
              "i  d  i  o  t": "idiot", "stuupid": "stupid", "idiot!": "idiot"}
    bodies = [f"you {written}, go" for written in hidden] + ["A good Letter will keep all happy", "1 3 5 7 0", "a$$", "xx", "yy"]
    wanted = [f"you {meant}, go" for meant in hidden.values()] + bodies[len(hidden):-3] + ["ass"]
    assert [restorer.restore(b) for b in bodies][:-2] == wanted
    assert restorer.restore_all(pa.array(bodies)).to_pylist() == [restorer.restore(b) for b in bodies]


def test_whole_batches_are_restored_alike(spark):
    import pyarrow as pa

    restorer = Restorer(character_model(sample(spark)))
    bodies = ["", "a", "you m0r0n\nand id1ot", "x i d i o t y", "nothing to do!!", "é 3é idiooot", "w0rthl3$$", " ", "a b c"]
    assert restorer.restore_all(pa.array(bodies)).to_pylist() == [restorer.restore(b) for b in bodies]


def test_held_out_texts_plain_and_disguised(spark):
    docs = sample(spark)
    model = fit_toxicity(docs, docs)
    fresh = list(texts(200, 2))
    disguised = [(t.replace("moron", "m0r0n").replace("idiot", "i d i o t").replace("worthless", "worthlesssss"), y)
                 for t, y in fresh]
    got = by_id(score_toxicity(documents(spark, [t for t, _ in fresh + disguised]), model))
    right = [got[i].predicted == y for i, (_, y) in enumerate(fresh + disguised)]
    assert sum(right[:200]) >= 198 and sum(right[200:]) >= 190


def test_odd_rows_single_labels_and_empty_tables(spark):
    docs = documents(spark, odd_texts()).selectExpr("*", "'x' AS Score")
    model = fit_toxicity(docs, sample(spark))
    scored = score_toxicity(docs, model)
    assert [c for c in scored.columns if c.lower() == "score"] == ["score"]
    assert all(0 <= r.score <= 1 and r.predicted == 0 for r in scored.collect())
    empty = spark.createDataFrame([], SCHEMA)
    for labelled in (sample(spark).where("toxic = 0"), sample(spark).limit(0)):
        assert all(r.predicted == 0 for r in score_toxicity(docs, fit_toxicity(empty, labelled)).collect())
    assert score_toxicity(empty, model).count() == 0
