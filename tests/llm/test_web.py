"""Web archives and the URL filter."""

from __future__ import annotations

import gzip
import math
import random
from collections import Counter

import pytest

from mealgrid.llm import url_filter, web_archives
from mealgrid.llm.cluster import shared_file

PAGES = [(5, "http://a.example/x y", "<p>é</p>"), (3, "http://b.example/", "<p>é</p>"), (4, None, ""), (9, "u", None),
         (None, "v", "<p>é</p>"), (7, "w", "WARC/1.1\r\n\r\nnot a record"), (7, "w", "WARC/1.1\r\n\r\nnot a record")]


def test_archives_give_back_every_payload(spark):
    index = web_archives.archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string"))
    found = web_archives.read_archives(index, keep_payload=True).collect()
    html = dict((i, (h or "").encode()) for i, _, h in PAGES)
    assert sorted(str(r.page_id) for r in found) == sorted(str(i) for i, _, _ in PAGES)
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), web_archives.digest_of(html[r.page_id]))
        assert r.payload == (html[r.page_id] if r.record_type == "response" else None)
    refers = {r.page_id: r.refers_to for r in found if r.record_type == "revisit"}
    assert refers == {5: 3, None: 3, 9: 4, 7: 7}
    # An archive is still one gzip file for readers that start at its beginning.
    system, path = shared_file(index.first().archive)
    with system.open_input_stream(path, compression=None) as raw:
        assert gzip.decompress(raw.read()).startswith(b"WARC/1.1\r\n")
    assert web_archives.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


RULES = [url_filter.Rule("org/", "allow"), url_filter.Rule("example.org/es/", "block"), url_filter.Rule("com/de/", "block")]


def test_rules_and_sites(spark):
    urls = [("http://WWW.Example.ORG/es/1?q", "www.example.org", "/es/1", "example.org/es/"), ("x://a.org/", "a.org", "/", "org/"),
            ("x://borg/", "borg", "/", None), ("x://a.org", "a.org", "", None), ("a.org/", "", "", None), (None, "", "", None),
            ("x://a.com/de/?y://b.org/", "a.com", "/de/", "com/de/"), ("x://org#/", "org", "", None), ("", "", "", None)]
    rows = spark.createDataFrame([(u, "clash") for u, *_ in urls], "url string, verdict string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(rows, RULES).collect()}
    verdicts = {r.site: r.verdict for r in RULES}
    for url, host, path, rule in urls:
        assert found[url][:3] == (host, path, rule)
        assert found[url][3] == verdicts.get(rule, found[url][3]) and found[url][3] in ("allow", "block")


def test_models_learn_from_the_rules(spark):
    urls = [f"http://news{k}.org/story/{k}" for k in range(200)] + [f"http://casino{k}.com/de/bet/{k}" for k in range(200)]
    rows = spark.createDataFrame([(u,) for u in [*urls, "http://news.net/story/7", "http://casino.net/bet/7"]], "url string")
    found = {r.url: r.verdict for r in url_filter.judge_urls(rows, RULES).where("rule is null").collect()}
    assert found == {"http://news.net/story/7": "allow", "http://casino.net/bet/7": "block"}


def test_scores_equal_plain_counting(spark):
    chance = random.Random(4)
    urls = ["http://" + "".join(chance.choices("abé/.", k=chance.randrange(1, 30))) for _ in range(60)] * 2
    labelled = [(u, (None, True, False)[i % 3]) for i, u in enumerate(urls)]
    labelled += [("", True), ("x", None)]
    order, seen = url_filter.ORDER, Counter()
    for url, allowed in labelled:
        padded = "\n" * order + url
        for i in range(order, len(padded)):
            for k in range(order + 1):
                seen[allowed, padded[i - k:i], padded[i]] += 1
                seen[allowed, padded[i - k:i], None] += 1

    def score(url):
        padded, total = "\n" * order + url, 0.0
        for i in range(order, len(padded)):
            for label, sign in ((True, 1), (False, -1)):
                p = 1 / 256
                for k in range(order + 1):
                    context = padded[i - k:i]
                    p = (seen[label, context, padded[i]] + 2 * p) / (seen[label, context, None] + 2)
                total += sign * math.log(p)
        return total / len(url)

    rows = spark.createDataFrame(labelled, "url string, allowed boolean")
    found = {r.url: r.score for r in url_filter.score_urls(rows).collect()}
    assert found == pytest.approx({u: score(u) for u in {u for u, _ in labelled} - {""}})


def test_an_empty_table_of_urls(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
