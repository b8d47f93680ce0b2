"""URL filter against a plain model of its rules and of the propagation, on pages made up for the test."""

from __future__ import annotations

import re

import pytest

from eddy.llm.url_trust import Rule, host_links, judged, propagated

RULES = [Rule("allow", "org", "/"), Rule("block", "a.org", "/es/"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def pages(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")


def plain_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_longest_rule_wins(spark):
    urls = [
        "http://A.org/es/1", "http://x.a.org/es/", "http://a.org/en/es/", "http://ba.org/es/", "http://org/x", "http://a.org", "http://a.org?/es/",
        "http://n.com/fr/#/de/", "http://n.com/de/?x", "http://n.com/it/", "ftp://É.net/ü", "no address", "", None, "x://a.org/es/://b.com/fr/", "http:///es/", "://org\n/\n",
    ]
    found = judged(pages(spark, [(u, None) for u in urls]), RULES).orderBy("page_id").collect()
    for row, url in zip(found, urls, strict=True):
        host, path, rule, verdict = plain_rule(url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_propagation_equals_a_plain_iteration(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("c", "d", 2), ("e", "d", 1), ("d", "c", 5)]
    seeds = {"a": (10, 0), "d": (1, 4), "lonely": (2, 3)}
    trust, distrust = {}, {}
    for _ in range(20):
        next_trust = {h: 0.15 * s[0] for h, s in seeds.items()}
        next_distrust = {h: 0.15 * s[1] for h, s in seeds.items()}
        for x, y, w in links:
            next_trust[y] = next_trust.get(y, 0) + 0.85 * trust.get(x, 0) * w / sum(l[2] for l in links if l[0] == x)
            next_distrust[x] = next_distrust.get(x, 0) + 0.85 * distrust.get(y, 0) * w / sum(l[2] for l in links if l[1] == y)
        trust, distrust = next_trust, next_distrust
    edges = spark.createDataFrame(links, "source string, target string, weight long")
    start = spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust long, distrust long")
    found = {r.host: (r.trust, r.distrust) for r in propagated(edges, start, rounds=19).collect()}
    assert found.keys() == {"a", "b", "c", "d", "e", "lonely"}
    for host, values in found.items():
        assert values == pytest.approx((trust.get(host, 0), distrust.get(host, 0)))


def test_links_between_hosts(spark):
    html = """<a href="http://B.net/x">1</a><a HREF = '//b.net'>2</a><a href=/own>3</a><a href=https://c.d.e.net?q>4</a><a data-href="http://no.net">"""
    found = {(r.source, r.target): r.weight for r in host_links(pages(spark, [("http://a.net/", html), (None, html), ("http://a.net", None)])).collect()}
    assert found == {("a.net", "b.net"): 2, ("a.net", "c.d.e.net"): 1, ("c.d.e.net", "d.e.net"): 1, ("d.e.net", "c.d.e.net"): 1, ("d.e.net", "e.net"): 1, ("e.net", "d.e.net"): 1}


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    rows = [("http://bad.com/de/1", "")] * 3 + [("http://good.org/1", '<a href="http://friend.net/">')]
    rows += [("http://farm.net/1", '<a href="http://bad.com/de/1">'), ("http://friend.net/1", ""), ("http://unknown.net/1", "")]
    frame = pages(spark, rows).selectExpr("page_id", "url", "html", "1 as judged", "2 as shunned", "3 as host", "4 as `a.b`", "5 as verdict")
    found = judged(frame, RULES)
    assert found.columns == [*frame.columns, "path", "rule"]
    assert [r.verdict for r in found.orderBy("page_id").collect()] == ["block"] * 3 + ["allow", "block", "allow", "allow"]
    assert {(r.judged, r.shunned, r["a.b"]) for r in found.collect()} == {(1, 2, 4)}


def test_empty_table_and_no_rules(spark):
    assert judged(pages(spark, []), RULES).collect() == []
    assert [(r.rule, r.verdict) for r in judged(pages(spark, [("http://a.org/", "")]), []).collect()] == [(None, "allow")]
