"""Listed URL rules against a plain lookup, mined ones on made-up sites."""

from __future__ import annotations

import re

from platewise.llm import url_rules
from platewise.llm.queries import URL_RULES

URLS = [
    None, "", "no scheme.com/en/", "https://Example.COM/en/1", "https://www.example.com/en/1", "http://a.www.example.com/en/",
    "https://example.com/de/1?x=/en/", "https://example.com", "https://notexample.com/en/", "ftp://x.net/es/1", "x://net/fr/",
    "https://a.net/ES/1", "https://a.org/es/1#://b", "https://Ä.com/en", "a://b.com?c://d.net/es/", "https://a.net\n/es/",
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, verdict) for verdict, h, p in URL_RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_listed_rules(spark):
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(URLS)], "page_id long, url string, extra string")
    rows = {r.page_id: r for r in url_rules.judge_urls(pages, URL_RULES).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host, path, rule, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule), url
        assert rows[i].verdict == (verdict or rows[i].verdict) and rows[i].verdict in ("allow", "block")
        assert rows[i].extra == "kept"


def test_mined_rules_judge_the_rest(spark):
    urls = [f"https://shop{i % 9}.casino.net/es/{i}" for i in range(200)]
    urls += [f"https://news{i % 9}.paper.com/de/{i}" for i in range(200)]
    new = ["https://shop1.casino.org/de/1", "https://news1.paper.org/it/1", "https://unseen.org/x"]
    pages = spark.createDataFrame([(u,) for u in urls + new + new[:1]], "url string")
    rows = [(r.url, r.rule, r.verdict) for r in url_rules.judge_urls(pages, URL_RULES).collect() if r.url in new]
    assert sorted(rows) == sorted(zip(new + new[:1], [None] * 4, ["block", "allow", "allow", "block"]))


def test_empty_and_undecided_tables(spark):
    assert url_rules.judge_urls(spark.createDataFrame([], "url string"), URL_RULES).count() == 0
    one = spark.createDataFrame([("https://a.org/",)], "url string")
    assert [r.verdict for r in url_rules.judge_urls(one, URL_RULES).collect()] == ["allow"]
