"""URL rules against trying every rule on every URL, and the tokens found in patterns."""

import random
import re

import pytest

from weaklabel.llm import url_rules


@pytest.mark.parametrize("pattern, tokens", [
    (r"(?:[^/]*\.)?example\.org/ads/", ("org", "ads")), (r".*/track/\d+/pixel\.gif$", ("track", "pixel", "gif")), (r".*/(ads|promo)/x/", ("x",)), (r".*/ad", ()),
    (r".*/one/|.*/two/", ()), (r".*/a(?:/b/)c/", ("a", "b", "c")), (r".*/a(/b/)?c/", ()), (r".*/ab?/cd*/e{2}/f+/g/", ("g",)), (r".*[/]x[/]y/z/", ("z",)),
    (r".*/v\.1/", ("v", "1")), (r"^shop\-now/", ("shop", "now")), (r".*/A1/", ("a1",)), (r".*/x(?!/no/)/y/", ("y",)),
])
def test_tokens_are_those_that_every_match_holds(pattern, tokens):
    assert url_rules.needed_tokens(pattern) == tokens


def test_equals_trying_every_rule(spark):
    draw = random.Random(4)
    part = lambda: draw.choice(["ads", "shop", "a", "b1", "news", "x-y", "2024", "upads", "Ads"])
    urls = [(i, f"http://{part()}.{part()}.org/{part()}/{part()}{draw.choice(['', '/', '.html', '?q=/ads/'])}") for i in range(400)] + [(400, None), (401, "no")]
    patterns = [r".*/ads/", r"(?:[^/]*\.)?shop\.", r".*/(a|b1)/", r".*\d{4}", r"ads\.news\.org/", r".*/x-y/\w+\.html$", r"[^/]*/news/.*ads", None, r".*/nowhere/"]
    table = spark.createDataFrame([(f"r{i}", p, draw.choice(["allow", "block"]), i % 4, "x") for i, p in enumerate(patterns)],
                                  "name string, pattern string, verdict string, rank int, note string")
    rules = url_rules.rules_of(table)
    assert len(rules) == len(patterns) - 1 and {r.tokens for r in rules} > {("ads",), ()}
    judged = url_rules.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules=rules).collect()
    assert len(judged) == len(urls)
    for r in judged:
        host, path = re.match(r".*?://([^/?#]*)([^?#]*)", r.url).groups() if r.url and "://" in r.url else ("", "")
        fits = [(rule.rank, rule.name, rule.verdict) for rule in rules if re.match(rule.pattern, host.lower() + path)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))
