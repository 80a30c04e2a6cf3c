from __future__ import annotations

import re

from churnmart.llm.url_rules import RULES, match_rules

RULE_SCHEMA = "host string, path string, verdict string"


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (h in ("", host) or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def check(spark, urls, rules):
    rows = list(enumerate(urls))
    pages = spark.createDataFrame([(i, u, "other") for i, u in rows], "page_id long, url string, key string")
    found = match_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted((i, *expected(u, rules)) for i, u in rows)


def test_nested_rules_and_odd_addresses(spark):
    hosts = ["example.org", "a.example.org", "EXAMPLE.org", "badexample.org", "x.com", "com", "net", "", "b..org"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?q=/es/", "/fr/a#b", "/de/é"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme.org/", "a://b://example.org/es/"]
    check(spark, urls, RULES)


def test_deep_rules_and_rules_for_all_hosts(spark):
    rules = [("", "/x/", "block"), ("org", "", "allow"), ("a.b.org", "/x/y/", "block"), ("b.org", "/x/", "allow"), ("b.org", "/x/y/z", "allow")]
    urls = [f"s://{h}{p}" for h in ("org", "a.b.org", "b.org", "c.a.b.org", "de") for p in ("", "/x/", "/x/y/", "/x/y/z1", "/w")]
    check(spark, urls, rules)


def test_repeated_rows_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")] * 3 + [(None, None)] * 2, "page_id long, url string")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    assert match_rules(pages, rules).count() == 5
    assert match_rules(pages.limit(0), rules).count() == 0
    assert {r.rule for r in match_rules(pages, rules.limit(0)).collect()} == {None}
