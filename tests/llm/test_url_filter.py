"""Verdicts on urls against plain rules in Python."""

import random

from cardlift.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.b.org/": "block"}


def brute(url: str | None) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule in RULES:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    unwanted = set(host.replace("-", ".").split(".")) & set(url_filter.UNWANTED_HOST_WORDS)
    return host, path, rule, RULES[rule] if rule else "block" if unwanted else "allow"


def test_equals_plain_rules(spark):
    rng = random.Random(4)
    hosts = ["example.net", "EXAMPLE.com", "www.example.com", "a.b.org", "x.a.b.org", "org", "net", "notnet", "cheap-pills.example.com", "spamless.org", "a..net", "", "É.org:80"]
    urls = [None, "", "no scheme", "http://", "://net", "http://a.net?x=/en/", "http://a.net#/", "http://e.org/fr/\nx", "http://x://y.net/"]
    urls += [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', '/de/1', '/fr/?q', '/fr', '?/de/', '#x'])}" for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, key int")
    rows = url_filter.filter_urls(pages, RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == brute(urls[r.page_id]), urls[r.page_id]
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0


def test_cascade_is_exact(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) AS key")
    cascade = url_filter.Cascade(universe, universe.where("key LIKE '%7'"))
    assert len(cascade.levels) > 1
    assert universe.where(cascade.holds(universe["key"]) != universe["key"].endswith("7")).count() == 0
