from __future__ import annotations

from cohortlens.llm.url_filter import judge_urls


def test_rules_and_aliases(spark):
    # Invented pages.
    rows = [
        (1, "https://WWW.Example.com/en/a?x=1", ""),
        (2, "http://example.com/en/a#top", None),
        (3, "http://sub.example.com/de/", ""),
        (4, "http://a.net/es/1", ""),
        (5, "http://b.org/copy", '<head><link href="http://a.net/es/1" rel="canonical"></head>'),
        (6, "http://c.org/x/y", '<META http-equiv=refresh content="0; url=../z"> <link rel=canonical href=/copy2>'),
        (7, "http://c.org/copy2", '<link rel="canonical" href="//b.org/copy">'),
        (8, "http://d.org/", '<link rel="canonical" href="http://d.net/fr/gone"><link rel="canonical" href="http://d.com/ok">'),
        (9, None, '<link rel="canonical" href="http://a.net/es/1">'),
        (10, "no scheme", ""),
        (11, "http://example.com", ""),
        (12, "http://notexample.com/en/", ""),
        (13, "http://e.org/?q=://x", '<link rel="stylesheet" href="http://a.net/es/1">'),
        (13, "http://e.org/?q=://x", '<link rel="stylesheet" href="http://a.net/es/1">'),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as rule", "2 as fit")
    got = sorted(tuple(r) for r in judge_urls(pages).collect())
    assert got == [
        (1, "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        (2, "example.com", "/en/a", "example.com/en/", "block"),
        (3, "sub.example.com", "/de/", "com/", "allow"),
        (4, "a.net", "/es/1", "net/es/", "block"),
        (5, "b.org", "/copy", None, "block"),
        (6, "c.org", "/x/y", None, "block"),
        (7, "c.org", "/copy2", None, "block"),
        (8, "d.org", "/", None, "allow"),
        (9, "", "", None, "allow"),
        (10, "", "", None, "allow"),
        (11, "example.com", "", None, "allow"),
        (12, "notexample.com", "/en/", "com/", "allow"),
        (13, "e.org", "/", None, "allow"),
        (13, "e.org", "/", None, "allow"),
    ]
    assert judge_urls(pages.limit(0)).collect() == []
