"""All personal data here is made up for the tests."""

import random
import re

from samples import SCHEMA, by_id, documents, odd_texts

from riskline.llm.privacy import find_personal_data, sanitise

PEOPLE = [
    "mail a.b+c@mail.example.com, x@y, @z.com p@q@r.example. s@-.-", "10.0.0.1 999.1.1.1.1 1.2.3 1.2.3.4.5.6.7.8 007.08.9.10",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 or 378282246310005", "+44 (0)20 7946-0958 +1 + 12 +123.456.789.012.345.6789",
    "9" * 5000, "1." * 4000, "é@é.com ü+4915112345678 a@b.c@d.e", "0" * 16, "+" * 500 + "1 2", "a" * 3000 + "@" * 300,
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    text, spans = text or "", []
    spans += [(m.start(), 0, "email", m.end()) for m in
              re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        spans += [(m.start(), 1, "ip", m.end())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        spans += [(m.start(), 2, "card", m.end())] if 14 <= len(digits) <= 19 and luhn(digits) else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        spans += [(m.start(), 3, "phone", m.end())] if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15 else []
    return [(k, a, b) for a, _, k, b in sorted(spans)]


def test_patterns_equal_a_plain_search(spark):
    texts = odd_texts() + PEOPLE
    got = by_id(find_personal_data(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].personal] == plain(text), repr(text)[:80]


def test_identifiers_without_a_letter_or_digit(spark):
    for texts in (["-@-.-"], ["write to jo@example.com", "-@-.-"], ["-@-.-", "write to jo@example.com", "-@-.-"]):
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        got = find_personal_data(rows).orderBy("doc_id").collect()
        assert [[tuple(s) for s in r.personal] for r in got] == [plain(t) for t in texts]
        assert [r.text for r in sanitise(rows).orderBy("doc_id").collect()] == [t[:-len(t.split()[-1])] + "[EMAIL]" for t in texts]


def revealing():
    """One address whose neighbours always name its owner, among other addresses and words."""
    places = "harbour market station library garden museum theatre castle".split()
    texts = [f"Ask Quillfeather at {p} on weekday{i} write jo@example.com for {p}{i} news" for i, p in enumerate(places)]
    texts += [f"Visit the {p} on weekday{i} or write desk{i % 3}@example.org for {p} news" for i, p in enumerate(places * 3)]
    return texts + ["Quillfeather", "No personal data here", None, ""]


def test_terms_that_reveal_an_identifier(spark):
    texts = revealing()
    got = by_id(find_personal_data(documents(spark, texts)))
    named = {i: {texts[i][s.start:s.end] for s in got[i].terms} for i in range(len(texts))}
    alone = texts.index("Quillfeather")
    assert all(named[i] == {"Quillfeather"} for i in [*range(8), alone])
    assert not any(named[i] for i in range(8, len(texts)) if i != alone)


def test_a_term_is_marked_far_from_its_identifier_but_not_inside_one(spark):
    far = "é " * 100 + "QUILLFEATHER said so; quillfeather@example.com"
    texts = [*revealing(), far]
    got = by_id(find_personal_data(documents(spark, texts), max_disclosure=0.5))[len(texts) - 1]
    assert [far[s.start:s.end] for s in got.terms] == ["QUILLFEATHER"]


def test_copies_of_one_passage_prove_nothing(spark):
    got = find_personal_data(documents(spark, ["Ask Quillfeather or write jo@example.com soon"] * 30))
    assert not any(r.terms for r in got.collect())


def prose(rng, size=60):
    return [rng.choice("kalo mire nusa revo tila vano delu pori sema".split()) + str(rng.randrange(50)) for _ in range(size)]


def test_a_fixed_signature_reveals_its_owner_but_not_in_edited_copies(spark):
    rng = random.Random(3)
    letters = [" ".join(prose(rng)) + " Jane Quillfeather, Correspondence Office jo@example.com" for _ in range(12)]
    passage, copies = prose(rng), []
    for i in range(40):
        edited = list(passage)
        edited[rng.randrange(60)] = f"edit{i}"
        copies.append(" ".join(edited) + " John Inkhorn, Reception al@example.com")
    got = by_id(find_personal_data(documents(spark, letters + copies)))
    named = [{t[s.start:s.end] for s in got[i].terms} for i, t in enumerate(letters + copies)]
    assert all("Quillfeather" in n for n in named[:12])
    assert not any(named[12:])


def test_sanitised_texts(spark):
    texts = revealing()
    docs = documents(spark, texts).selectExpr("*", "1 AS terms", "2 AS _k3")
    out = sanitise(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    got = by_id(out)
    assert got[0].text == "Ask [TERM] at harbour on weekday0 write [EMAIL] for harbour0 news"
    assert got[texts.index("Quillfeather")].text == "[TERM]"
    assert [got[i].text for i in range(len(texts) - 3, len(texts))] == texts[-3:]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert find_personal_data(empty).count() == 0
    assert sanitise(empty).count() == 0
