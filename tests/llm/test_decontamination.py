import hashlib
import re

from samples import SCHEMA, by_id, documents, odd_texts

from riskline.llm.decontamination import drop_contaminated, find_contamination

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain(text, items):
    doc, hit, found = words(text), set(), set()
    for name, body in items:
        item = words(body)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {name} if name is not None else set()
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), digest, bool(hit)


def sample(spark):
    texts = odd_texts()
    long = texts[-3]
    items = [("10", long[100:400]), ("9", long[300:700]), ("9", long[300:700]), ("2", texts[0]), ("3", "Éclair, river"),
             ("4", "niño"), ("5", ""), ("6", None), ("7", "no such passage in any of the documents at all, none"),
             (None, long[900:1000])]
    texts += [f"before {long[100:400].upper()} after", "ÉCLAIR river", "Éclair -- RIVER stone"]
    return texts, items, spark.createDataFrame(items, "item_id string, text string")


def check(got, texts, items):
    for i, text in enumerate(texts):
        row = got[i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == plain(text, items), i


def test_hits_equal_a_plain_search(spark):
    texts, items, table = sample(spark)
    check(by_id(find_contamination(documents(spark, texts), table)), texts, items)


def test_items_beyond_one_broadcast_are_scanned_in_blocks(spark):
    texts, items, table = sample(spark)
    check(by_id(find_contamination(documents(spark, texts), table, block_bytes=500)), texts, items)


def test_dropping_keeps_clean_rows_whole(spark):
    texts, items, table = sample(spark)
    docs = documents(spark, texts).selectExpr("*", "7 AS n_hit")
    kept = drop_contaminated(docs, table)
    assert kept.columns == docs.columns
    clean = {i for i, t in enumerate(texts) if not plain(t, items)[1]}
    assert {r.doc_id for r in kept.collect()} == clean | {None}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    none = spark.createDataFrame([], "item_id string, text string")
    assert find_contamination(empty, none).count() == 0
    assert not by_id(find_contamination(documents(spark, ["a b"]), none))[0].contaminated
