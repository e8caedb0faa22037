import os

from samples import SCHEMA, by_id, documents, odd_texts

from riskline.llm.token_counts import VOCABULARY, Merges, count_tokens

EXTRA = ["aaaaaaaaaaaaaaa bbbbbbb !!!!!!! ........", "we'll I'm they've it's 'tis", "x<|endoftext|>y  <|endoftext|>",
         "tab\t\ttab  \n\n  end   ", "a\x1cb\x1fc\x85d\u2003e\u00a0f\u200bg\ufeffh", "٣٤٥ Ⅷ ½ ²", "👩‍👩‍👧 naïve e\u0301",
         "0123456789" * 50, "\x00\x01 control"]


def test_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library = Tokenizer.from_file(path)
    texts = odd_texts() + EXTRA
    got = by_id(count_tokens(documents(spark, texts), path, limit=100))
    for i, text in enumerate(texts):
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (
            want, len((text or "").encode()), want > 100), repr(text)[:80]


def test_parts_beside_a_special_token_that_equal_spaced_pieces():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    library = Tokenizer.from_file(path)
    for texts in (["x<|endoftext|> ", "a final space "], ["<|endoftext|> foo", "a foo"]):
        merges = Merges(path)
        for _ in range(2):
            assert merges.count_texts(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_slices_of_texts_without_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    for texts, counts in (([None], [0]), (["", None], [0, 0]), (["<|endoftext|>"], [1]), (["", "<|endoftext|>"], [0, 1])):
        alone = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        assert [r.n_tokens for r in count_tokens(alone, path).orderBy("doc_id").collect()] == counts


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    assert count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0
