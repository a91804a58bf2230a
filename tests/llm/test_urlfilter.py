from voltframe.llm.queries import URL_RULES
from voltframe.llm.urlfilter import PATTERN_RULES, Rule, judge

URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.com/en/1": ("", "", None, "allow"),
    "http://Blog.Example.COM/en/1?x=/y": ("blog.example.com", "/en/1", "example.com/en/", "block"),
    "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://a.www.example.com/en/#x": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "https://example.com": ("example.com", "", None, "allow"),
    "https://example.com?u=http://x.net/es/": ("example.com", "", None, "allow"),
    "x://y://net/es/": ("y:", "//net/es/", None, "allow"),
    "ftp://net/es/1": ("net", "/es/1", "net/es/", "block"),
    "http://a.net/fr": ("a.net", "/fr", None, "allow"),
    "http://ads.shop.org/x": ("ads.shop.org", "/x", None, "block"),
    "http://shop.org/a/banner/b.gif": ("shop.org", "/a/banner/b.gif", None, "block"),
    "http://shop.org/\n/b": ("shop.org", "/\n/b", None, "allow"),
}


def test_verdicts(spark):
    rows = [(i, url, "h") for i, url in enumerate([*URLS, "http://a.net/es/", "http://a.net/es/"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    judged = {r["row"]["page_id"]: r for r in judge(pages, URL_RULES + PATTERN_RULES).collect()}
    assert len(judged) == len(rows)
    for i, want in enumerate(URLS.values()):
        r = judged[i]
        assert (r["host"], r["path"], r["rule"] if r["tier"] == 1 else None, r["verdict"]) == want, rows[i]
    assert judge(pages.limit(0), URL_RULES).count() == 0


def test_rules_are_filed_under_tokens_that_stand_alone():
    assert Rule("example.com/en/", "block").tokens == ["example", "com", "en"]
    assert Rule("*track*/pixel", "block").tokens == []
    assert Rule("ads.*/x/", "block").tokens == ["ads", "x"]


def test_a_rule_without_tokens_meets_every_url(spark):
    pages = spark.createDataFrame([(1, "http://a.b/xtracky/1")], "page_id long, url string")
    assert judge(pages, (Rule("*track*", "block"),)).first()["verdict"] == "block"
