"""Curated rules against plain Python, and rules mined from made-up and from real reviews."""

import os
import re

from pyspark.sql import functions as F

from feedframe.llm import url_rules
from feedframe.llm.url_rules import RULES, filter_urls, mine_token_rules


def reviews_of(spark, rows):
    return spark.createDataFrame(rows, "url string, verdict string")


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, key=lambda f: len(f[0]), default=(None, None)))


def test_curated_rules(spark):
    urls = [
        None, "", "no scheme", "http://a.NET/x", "https://Example.net/en/1?q=://b#f", "https://xexample.net/en/",
        "http://net/", "http://planet/", "http://a.example.com/de/2", "http://a.example.com/de", "ftp://É.org/fr/",
        "a://b.org?x/fr/", "x://y.net", "x://example.net/en/://c.com/de/", "http://a.net/" + "z/" * 50000,
    ]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    reviews = reviews_of(spark, [(u, "block") for u in urls] + [("a.com/x", None)])
    rows = filter_urls(df, reviews).collect()
    assert len(rows) == 2 * len(urls)
    for r in rows:
        host, path, rule, verdict = expected(urls[r.page_id])
        assert (r.filtered.host, r.filtered.path, r.filtered.rule) == (host, path, rule)
        assert r.filtered.verdict == verdict if verdict else r.filtered.verdict in ("allow", "block")
    assert filter_urls(df.limit(0), reviews.limit(0)).count() == 0


def test_mined_combinations(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "SUPPORT", 0.05)
    rows = [(["host:com", "path:pills", f"path:{i}"], "block") for i in range(50)]
    rows += [(["host:com", "path:news", f"path:{i}"], "allow") for i in range(50)]
    rows += [(["host:org", "path:pills"], "allow")] * 60
    found = mine_token_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    assert [r.rule for r in found if r.verdict == "block"] == [["host:com", "path:pills"]]
    assert ["host:com"] not in [r.rule for r in found]


def test_reviews_decide_other_addresses(spark):
    """Reviews made up for the test, thirty path segments in some of them."""
    long = "/".join(f"s{k}" for k in range(30))
    rows = [(f"HTTP://A{i}.com/cheap/{i} ", " BLOCK") for i in range(50)] + [(f"a{i}.com/fr/{i}", "allow") for i in range(50)]
    rows += [(f"http://a{i}.com/{long}/{i}", "allow" if i % 2 else "block") for i in range(40)] + [(None, "block"), ("x", None)]
    urls = ["http://z.com/cheap/1", "http://z.com/other/1", "http://z.com/fr/cheese", "http://z.net/fr/1", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: r.filtered.verdict for r in filter_urls(df, reviews_of(spark, rows)).collect()}
    assert [found[u] for u in urls] == ["block", "allow", "allow", "block", "allow"]


def test_held_out_reviews(spark, data_dir):
    reviews = spark.read.parquet(os.path.join(data_dir, "sf0.1", "page_reviews.parquet"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(3)) == 0
    asked = reviews.where(held_out & F.col("verdict").isNotNull()).withColumn("people", F.lower(F.trim("verdict")))
    found = filter_urls(asked, reviews.where(~held_out), rules=[]).select("people", "filtered.verdict").toPandas()
    assert (found.people == found.verdict).mean() > (found.people == "allow").mean() + 0.08
    assert (found.people[found.verdict == "block"] == "block").mean() > 0.8
