"""Rules decide where they fit; elsewhere similar addresses do."""

import os

from payscope.llm.url_filter import RULES, judge_addresses

SCHEMA = "page_id long, url string, host string, n long"


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "?#") if i >= 0], default=len(rest))
    rest = rest[:end]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if c.isascii() else c for c in host), slash + path


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.text), default=None)


def check(df):
    urls = [(r.page_id, r.url) for r in df.select("page_id", "url").collect()]
    rows = judge_addresses(df).collect()
    assert sorted(str(r.page_id) for r in rows) == sorted(str(i) for i, _ in urls)
    known = {}
    for i, u in urls:
        known.setdefault(i, set()).add(plain_parts(u))
    for r in rows:
        assert (r.host, r.path) in known[r.page_id]
        rule = plain_rule(r.host, r.path)
        assert r.rule == (rule.text if rule else None)
        assert r.verdict in ("allow", "block") and (not rule or r.verdict == rule.verdict)
    return rows


def test_rules_and_odd_addresses(spark):
    urls = [None, "", "no scheme/x", "http://ORG", "http://Sub.Example.ORG/es/1?a=/b", "x://example.org/en/12#q",
            "http://É.com/fr/", "http://notcom/de/1", "http://a.com/de/1", "http://a.com//de/", "a://b://c/d",
            "http://a.com?x=/de/", "http://line\nbreak.com/de/\n1", "http://example.org/en/2"]
    check(spark.createDataFrame([(i % 12, u, "x", 1) for i, u in enumerate(urls)] + [(None, "http://a.net/", "", 1)], SCHEMA))
    assert judge_addresses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unlabelled_hosts_follow_similar_addresses(spark):
    # Made-up addresses: every known /es/ page is blocked and every known /fr/ page allowed.
    urls = [f"http://h{i % 3}.example.org/es/{i}" for i in range(60)] + [f"http://a.com/fr/{i}" for i in range(60)]
    urls += ["http://other.net/es/7", "http://other.net/fr/7"]
    rows = check(spark.createDataFrame([(i, u, "", 0) for i, u in enumerate(urls)], SCHEMA))
    assert {r.page_id: r.verdict for r in rows if r.host == "other.net"} == {120: "block", 121: "allow"}


def test_sample_pages(spark, tables):
    check(spark.read.parquet(os.path.join(tables, "pages.parquet")))
