"""URL verdicts against plain Python."""

from stormcart.llm import urls
from stormcart.llm.urls import RULES, Rule, bloom_blocks, judge_urls

LISTED = ["http://Bad.example.net/a/?utm_source=x", "https://www.worse.net/b?id=3&ref=q#top", None, "no scheme", "http://"]


def plain(url):
    """Host, path and rule by slicing."""
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, rule


def test_rules_and_list(spark, monkeypatch):
    cases = {
        "https://bad.example.net/a": "block",
        "http://bad.example.net/a/#x": "block",
        "http://worse.net/b?id=3": "block",
        "http://worse.net/b?id=4": "allow",
        "http://worse.net/B?id=3": "allow",
        "http://shop.example.org/es/1": "block",
        "http://EXAMPLE.org/en/12": "block",
        "http://example.org/en/2": "allow",
        "http://example.org": "allow",
        "http://notexample.org/es/": "allow",
        "http://x.com/de/": "block",
        "http://x.com/fr/?a=/de/": "allow",
        "http://x.ÄOM/de/": "allow",
        "http://a://com/de/": "allow",
        "http://h\nost.com/de/\n?": "block",
        "http://x.com?/de/": "allow",
        "no scheme": "allow",
        "": "allow",
        None: "allow",
        "http://x.net/" + "y" * 100_000: "allow",
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*cases, *cases])], "page_id long, url string, rule string")
    listed = spark.createDataFrame([(u,) for u in LISTED], "url string")
    for urls_per_block, most in ((32, 1 << 20), (1, 1 << 20), (1, 1)):
        monkeypatch.setattr(urls, "URLS_PER_BLOCK", urls_per_block)
        monkeypatch.setattr(urls, "MOST_BLOCKS", most)
        got = {r.page_id: r for r in judge_urls(pages, listed).collect()}
        for i, (url, verdict) in enumerate([*cases.items()] * 2):
            host, path, rule = plain(url)
            assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule and rule.name, verdict), url
    assert judge_urls(pages.limit(0), listed).count() == 0
    assert {r.verdict for r in judge_urls(pages, listed.limit(0), [Rule("block", "net")]).collect()} == {"allow", "block"}


def test_filter_passes_all_listed_and_few_others(spark):
    listed = spark.range(20_000).selectExpr("concat('http://a.net/', id) url")
    pages = spark.range(40_000).selectExpr("id page_id", "concat('http://a.net/', id) url")
    assert {r.verdict: r["count"] for r in judge_urls(pages, listed, []).groupBy("verdict").count().collect()} == {"allow": 20_000, "block": 20_000}
    assert bloom_blocks(listed.toDF("canonical"), 625).count() == 625
