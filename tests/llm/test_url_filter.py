from spendlens.llm.url_filter import judge_urls

RULES = [("block", "net", "/"), ("allow", "a.net", "/en/")]
URLS = {
    "http://x.net/": ("net/", "block"),
    "http://x.net": (None, "allow"),
    "http://sub.A.NET/en/1": ("a.net/en/", "allow"),
    "http://ba.net/en/1": ("net/", "block"),
    "https://www.listed.org/p/?utm_source=x#top": (None, "block"),
    "http://listed.org/p": (None, "block"),
    "http://listed.org/p?id=2": (None, "allow"),
    "http://listed.org/q\n": (None, "allow"),
    "listed.org/p": (None, "allow"),
    "": (None, "allow"),
    None: (None, "allow"),
}


def test_rules_then_list(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, rule string, block string")
    listed = spark.createDataFrame([("http://listed.org/p/",), ("http://listed.org/p/",), (None,), ("",)], "url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, listed, RULES).collect()}
    assert found == dict(enumerate(URLS.values()))
    assert judge_urls(pages.limit(0), listed, RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, listed.limit(0), []).collect()} == {"allow"}


def test_filter_finds_every_listed_url_and_no_other(spark):
    pages = spark.range(20_000).selectExpr("id as page_id", "concat('http://h', id % 7, '.org/', id) as url")
    found = judge_urls(pages.union(pages.limit(1)), pages.where("page_id % 3 = 0").select("url"), [])
    assert found.where("(verdict = 'block') != (page_id % 3 = 0)").count() == 0
    assert found.count() == 20_001
