from pyspark.sql.functions import lit

from earshot.llm import queries, url_filter
from tests.llm.made_up import assert_rows, generate_text, write_tables

LONG_PATH = "/" + generate_text(0, 20_000).replace(" ", "/")
URL_FILTER_CASES = [
    (
        "https://A.Example.COM/en/X?q=/#f",
        "a.example.com",
        "/en/X",
        "example.com/en/",
        "block",
    ),
    (
        "http://x.www.example.com/en/",
        "x.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?to=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://net/es/\n://y", "net", "/es/\n://y", "net/es/", "block"),
    ("http://É.example.net/fr/#", "É.example.net", "/fr/", "net/fr/", "block"),
    ("http://example.org" + LONG_PATH, "example.org", LONG_PATH, None, "allow"),
    ("example.net/fr/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_labelled_urls():
    """Yield (url, blocked) pairs, blocking the casino host and any free/pills path."""
    for i in range(12):
        for host in ("casino", "news", "shop"):
            for path in ("free/pills", "free/maps", "buy/pills", "buy/maps"):
                blocked = host == "casino" or path == "free/pills"
                yield f"http://{host}.example.org/{path}/{i}", blocked


def test_site_rules_on_edge_case_urls(spark, tmp_path):
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(URL_FILTER_CASES)]
    pages = [(page_id, case[0]) for page_id, case in enumerate(URL_FILTER_CASES)] + [
        (None, URL_FILTER_CASES[0][0])
    ] * 2
    data_dir = write_tables(
        tmp_path, pages=pages, labels=[(1, None, None), (None, 0, 1)]
    )
    verdicts_df = queries.url_verdicts(spark, data_dir).drop("mined_rule", "confidence")
    assert_rows(verdicts_df, expected + [(None, *URL_FILTER_CASES[0][1:])] * 2)


def test_mined_rule_count_is_bounded_for_frequent_long_url(spark):
    url = "http://spam.example.org/" + generate_text(1, 60).replace(" ", "-")
    labelled_df = spark.range(50).select(
        lit(url).alias("url"), lit(True).alias("blocked")
    )
    assert url_filter.mine_rules(labelled_df).count() == 63


def test_mined_rules_combine_distant_tokens(spark, frame):
    # Synthetic URLs. The token pair reaches minimum support only if long and short URLs count together.
    filler = generate_text(2, 14).replace(" ", "/")
    rows = [(f"http://shop.test/{path}?pills", True) for path in (filler, "")] * 5
    rows += [(f"http://blog.test/{filler}/free?chips", True)] * 10
    allowed_urls = [
        "shop.test/{}?maps",
        "news.test/{}?pills",
        "news.test/{}/free?chips",
    ]
    allowed_urls += ["blog.test/{}/free", "blog.test/{}?chips"]
    rows += [("http://" + url.format(filler), False) for url in allowed_urls] * 10
    rules_df = url_filter.mine_rules(
        spark.createDataFrame(rows, "url string, blocked boolean")
    )
    assert {tuple(rule.combination): rule.support for rule in rules_df.collect()} == {
        ("host:shop", "query:pills"): 10,
        ("host:blog", "path:free", "query:chips"): 10,
    }
    verdicts_df = url_filter.classify_urls(
        frame("pages", enumerate(url for url, _ in rows)), [], rules_df
    )
    expected = enumerate("block" if blocked else "allow" for _, blocked in rows)
    assert_rows(verdicts_df.select("page_id", "verdict"), expected)


def test_handles_empty_pages_table(spark, tmp_path):
    assert (
        queries.url_verdicts(spark, write_tables(tmp_path, pages=[], labels=[])).count()
        == 0
    )
