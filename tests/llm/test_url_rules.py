"""Verdicts on urls: rules, precedence and aliases."""

from farebox.llm.url_rules import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CANONICAL = '<head><LINK href="{}" rel="canonical"></head>'
REFRESH = "<meta http-equiv='refresh' content='0; url={}'>"


def test_rules_and_aliases(spark):
    pages = {
        1: ("http://A.Example.NET/en/x?q=/de/#top", None, ("a.example.net", "/en/x", "example.net/en/", "allow")),
        2: ("https://example.net/de/x", "", ("example.net", "/de/x", "net/", "block")),
        3: ("https://badexample.com/de/", None, ("badexample.com", "/de/", None, "allow")),
        4: ("https://net", None, ("net", "", None, "allow")),
        5: (None, CANONICAL.format("http://x.net/"), ("", "", None, "allow")),
        6: ("no scheme", None, ("", "", None, "allow")),
        7: ("http://mirror.test/a", CANONICAL.format("http://x.net/a"), ("mirror.test", "/a", None, "block")),
        8: ("http://mirror.test/b#y", REFRESH.format("/a"), ("mirror.test", "/b", None, "block")),
        9: ("http://good.org/fr/c", REFRESH.format("http://mirror.test/b"), ("good.org", "/fr/c", "org/fr/", "allow")),
        10: ("http://mirror.test/c", None, ("mirror.test", "/c", None, "allow")),
        11: ("http://mirror.test/dir/d", CANONICAL.format("e"), ("mirror.test", "/dir/d", None, "allow")),
        12: ("http://mirror.test/dir/e", CANONICAL.format("//y.net/q"), ("mirror.test", "/dir/e", None, "block")),
    }
    pages[11] = (*pages[11][:2], (*pages[11][2][:3], "block"))  # a relative link to page 12
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h, _) in pages.items()], "page_id long, url string, html string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(table, RULES).collect()}
    assert got == {i: want for i, (_, _, want) in pages.items()}
    assert judge_urls(table.where("false"), RULES).count() == 0
    logged = spark.createDataFrame([("http://mirror.test/c", "http://z.net/")], "url string, alias string")
    assert judge_urls(table, RULES, logged).where("page_id = 10").first()["verdict"] == "block"
