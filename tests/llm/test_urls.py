import math
from collections import Counter

from pyspark.sql import functions as F

from rxcost.llm.urls import END, PRIOR, RULES, START, gram_scores, judge_urls

URLS = [
    "http://Sub.Example.ORG/es/a?x#y",
    "https://example.org/en/1234",
    "https://example.org/en/2",
    "http://notorg/",
    "http://org",
    "http://org/",
    "a://b.com/fr/://x",
    "http://x.com/de/#top",
    "no scheme",
    "",
    None,
    "://",
    "http://long.com/fr/" + "a" * 5000,
]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:cut], rest[cut:]
    return host.lower(), tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]


def plain_rule(host, path):
    fits = [
        r for r, _ in RULES
        if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])
    ]
    return max(fits, key=len, default=None)


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")


def test_parts_and_rules_match_plain_version(spark):
    rows = {r["id"]: r for r in judge_urls(pages(spark, URLS)).collect()}
    assert len(rows) == len(URLS)
    for i, url in enumerate(URLS):
        host, path = plain_parts(url)
        rule = plain_rule(host, path)
        assert (rows[i]["host"], rows[i]["path"], rows[i]["rule"]) == (host, path, rule)
        assert rows[i]["verdict"] in ({dict(RULES)[rule]} if rule else {"allow", "block"})


def test_gram_scores_match_recursive_definition(spark):
    allowed, blocked, order = ["abcab", "abd"], ["abxx", "cab", "x"], 3

    def counted(texts):
        padded = [START + t + END for t in texts]
        return Counter(p[max(0, i - order + 1) : i + 1] for p in padded for i in range(1, len(p)))

    good, bad = counted(allowed), counted(blocked)

    def chance(seen, gram):
        if not gram:
            return 1 / 256
        ends = {g[-len(gram) :]: 0 for g in seen if len(g) >= len(gram)}
        for g, n in seen.items():
            if len(g) >= len(gram):
                ends[g[-len(gram) :]] += n
        context = sum(n for g, n in ends.items() if g[:-1] == gram[:-1])
        return (ends.get(gram, 0) + PRIOR * chance(seen, gram[1:])) / (context + PRIOR)

    grams = sorted({*good, *bad})
    counts = spark.createDataFrame([(g, good[g], bad[g]) for g in grams], "gram string, allowed long, blocked long")
    got = {r["gram"]: r["ratio"] for r in gram_scores(counts, order).collect()}
    for gram in grams:
        assert math.isclose(got[gram], math.log(chance(good, gram) / chance(bad, gram)), rel_tol=1e-9, abs_tol=1e-12)


def test_models_carry_rules_over_to_like_urls(spark):
    urls = [f"http://news{i}.org/story/{i}" for i in range(40)] + [f"http://shop{i}.com/de/buy/{i}" for i in range(40)]
    rows = judge_urls(pages(spark, urls + ["http://news7.net/story/77", "http://shop7.net/de/buy/77"]))
    verdicts = dict(rows.where(F.col("id") >= 80).select("id", "verdict").collect())
    assert verdicts == {80: "allow", 81: "block"}


def test_tables_without_ruled_urls(spark):
    assert judge_urls(pages(spark, [])).count() == 0
    assert [r["verdict"] for r in judge_urls(pages(spark, ["http://a.net/", None])).collect()] == ["allow"] * 2
