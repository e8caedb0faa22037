from riskline.llm.url_filter import judge_urls

# invented addresses; the verdict is null where the classifier decides
CASES = [
    ("http://Shop.Example.NET/en/1", "shop.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("https://a.net", "a.net", "", None, None), ("https://a.net?q=/x/", "a.net", "", None, None),
    ("https://notexample.com/de/", "notexample.com", "/de/", None, None),
    ("https://x.example.com/de/?a", "x.example.com", "/de/", "example.com/de/", "block"),
    ("ftp://news.org/fr/a#b", "news.org", "/fr/a", "org/fr/", "allow"),
    ("go://one.org/x://two.net/", "one.org", "/x://two.net/", None, None),
    ("no scheme.net/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ("://net/", "net", "/", "net/", "block"), ("x\n://a.net/\nb", "a.net", "/\nb", "net/", "block"),
]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(CASES)], "page_id long, url string, Host string")
    out = judge_urls(pages)
    assert out.columns == ["page_id", "url", "host", "path", "rule", "verdict", "block_score"]
    for r in out.collect():
        _, host, path, rule, verdict = CASES[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_classifier_on_held_out_urls(spark):
    def urls(start, count):
        return [(f"http://{'casino-win' if i % 2 else 'library'}{i}.example/{'bonus' if i % 3 else 'page'}/{i}", i % 2)
                for i in range(start, start + count)]
    labelled = spark.createDataFrame(urls(0, 200), "url string, label int")
    judged = judge_urls(spark.createDataFrame(urls(1000, 100), "url string, want int"), labelled=labelled)
    assert all((r.verdict == "block") == bool(r.want) for r in judged.collect())


def test_copies_of_an_address_do_not_fill_the_sample(spark):
    labelled = [("http://casino.example/bonus", 1), ("http://library.example/page", 0)]
    pages = spark.createDataFrame(labelled, "url string, want int")
    judged = judge_urls(pages, labelled=spark.createDataFrame(labelled * 50, "url string, label int"), max_rows=40)
    assert all((r.verdict == "block") == bool(r.want) for r in judged.collect())


def test_one_label_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert judge_urls(pages).first().verdict == "allow"
    assert judge_urls(pages.where("page_id > 1")).count() == 0
