"""URL rules against testing each rule on each URL."""

import random

from tidewater.llm.queries import URL_RULES
from tidewater.llm.url_rules import Rule, RuleTrie, judge_urls, split_url


def test_urls_are_split_like_written():
    assert split_url("HTTP://A.Com/X?y=/z#q") == ("a.com", "/X")
    assert split_url("http://a.com?x://b/c") == ("a.com", "")
    assert split_url("a.com/x") == split_url(None) == ("", "")


def test_the_longest_rule_wins():
    rng = random.Random(7)
    hosts, paths = ["com", "a.com", "b.a.com", "net", "xa.com"], ["", "/", "/en", "/en/", "/en/x", "/en/x/y"]
    rules = [Rule(rng.choice(["allow", "block"]), h, p) for h in hosts for p in paths if rng.random() < 0.6]
    trie = RuleTrie(rules)
    for host in [*hosts, "c.b.a.com", "org", ""]:
        for path in [*paths, "/eng", "/en/xy/", "/fr"]:
            fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
            best = max(fits, key=lambda r: len(r.host + r.path), default=None)
            found = trie.match(host, path)
            assert (found and len(found.host + found.path)) == (best and len(best.host + best.path)), (host, path)


def test_block_beats_allow_of_the_same_place():
    assert RuleTrie([Rule("block", "a.b"), Rule("allow", "a.b")]).match("x.a.b", "").verdict == "block"


def test_pages(spark):
    urls = ["https://www.example.com/en/1", "https://blog.example.com/en/1", "http://x.net/fr/", "http://x.net/de/", "http://a.com", None, "x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(r)[3:] for r in judge_urls(pages, URL_RULES).orderBy("page_id").collect()]
    assert found == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/fr/", "block"), (None, "allow"),
                     (None, "allow"), (None, "allow"), (None, "allow")]
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0
