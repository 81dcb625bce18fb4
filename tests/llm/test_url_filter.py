"""Address rules against plain Python, and verdicts of the template tree."""

import re

from rentlens.llm.url_filter import RULES, filter_urls


def plain(url: str | None) -> tuple[str, str, str | None]:
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c < "\x80" else c for c in host)
    fits = [r for r in RULES for d, _, s in [r.partition("/")]
            if (host == d or host.endswith("." + d)) and path.startswith("/" + s)]
    return host, path, max(fits, key=len, default=None)


def test_rules_match_plain_python(spark):
    """Addresses made up for the test."""
    urls = [None, "", "no scheme/x", "http://", "http://A.Example.NET/en/1?x=/y#z", "https://example.net", "x://net/",
            "http://b.example.com/de/5", "http://notexample.com/de/5", "http://example.com/de", "http://q.org/fr/a//b",
            "http://example.net?u=http://a/en/", "http://É.net/é", "a://b://c/d", "http://h.com/#/de/", "http://x.net/\n/a",
            *(f"http://a.example.{t}/{p}/{i}" for t in ("net", "com", "org") for p in ("en", "de", "fr") for i in range(9))]
    df = spark.createDataFrame([(i % 50, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = filter_urls(df, RULES).collect()
    key = lambda r: tuple(map(repr, r))
    want = [(i % 50, *plain(u)) for i, u in enumerate(urls)]
    assert sorted([(r.id, r.host, r.path, r.rule) for r in got], key=key) == sorted(want, key=key)
    assert all(r.verdict == RULES[r.rule] for r in got if r.rule)
    assert filter_urls(df.limit(0), RULES).count() == 0


def test_templates_judge_what_no_rule_fits(spark):
    """On one made-up host, rules know half of the offers and all of the news."""
    rules = {f"shop.com/offer/{i}/": "block" for i in range(20)} | {"shop.com/news/": "allow"}
    urls = [f"http://shop.com/offer/{i}/{k}" for i in range(200) for k in range(2)]
    urls += [f"http://shop.com/news/{i}" for i in range(60)] + [f"http://other.com/offer/{i}" for i in range(30)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.host, r.path.split("/")[1]): set() for r in filter_urls(df, rules).collect()}
    for r in filter_urls(df, rules).collect():
        verdicts[r.host, r.path.split("/")[1]].add(r.verdict)
    assert verdicts == {("shop.com", "offer"): {"block"}, ("shop.com", "news"): {"allow"}, ("other.com", "offer"): {"allow"}}


def test_one_blocked_folder_does_not_block_its_siblings(spark):
    """Few made-up pages on a host whose only rule blocks one folder."""
    urls = [f"http://blog.example.com/{folder}/{i}" for folder in ("de", "fr", "en") for i in range(4)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {(r.path.split("/")[1], r.verdict) for r in filter_urls(df, RULES).collect()}
    assert verdicts == {("de", "block"), ("fr", "allow"), ("en", "allow")}
