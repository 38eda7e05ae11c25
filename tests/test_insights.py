"""Keyword yield and author influence against brute-force versions; numbered rows. All posts are made up."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from exitpulse import schemas
from exitpulse.operators import authors, keywords
from exitpulse.operators.ordering import number_rows
from exitpulse.plans import reads
from exitpulse.session import checkpoint_root

NOW = dt.datetime(2025, 10, 21, 12, 0, 0)
PAIRS = [("SPAIN", "spxodus"), ("POLAND", "pxodus"), ("POLAND", "polexit"), ("POLAND", "PolExit"), ("EU", "aa"), ("EU", "aaa"), ("FRANCE", "fr+")]


def _posts(spark, texts):
    rows = [(i, NOW, text, tags, "ann", 0, 0, False, False, None) for i, (text, tags) in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.STATUSES)


def _spots(text, word):
    return [i for i in range(len(text)) if text.startswith(word, i)]


def test_keyword_yield(spark):
    texts = [("SPXODUS now", None), ("spxodus and pxodus", []), (None, ["pxodus", "polexit"]), ("aaaa", None),
             ("aa aaa", ["fr+"]), ("xaax", ["AAA"]), (None, None), ("", ["", None])]
    got = {(r.country, r.keyword): (r.posts, r.sole, r.nested) for r in keywords.keyword_yield(
        _posts(spark, texts), spark.createDataFrame(PAIRS, "country string, keyword string")).collect()}
    pairs = sorted({(c, k.lower()) for c, k in PAIRS})
    want = {}
    for country, word in pairs:
        posts = sole = nested = 0
        for text, tags in texts:
            parts = [(text or "").lower(), ",".join(t for t in tags or [] if t is not None).lower()]
            if not any(word in p for p in parts):
                continue
            posts += 1
            sole += not any(k in p for c, k in pairs if c == country and k != word for p in parts)
            nested += all(any(i <= at and at + len(word) <= i + len(k) for _, k in pairs if len(k) > len(word) for i in _spots(p, k))
                          for p in parts for at in _spots(p, word))
        want[country, word] = (posts, sole, nested)
    assert got == want


def test_keyword_yield_without_keywords(spark):
    none = spark.createDataFrame([], "country string, keyword string")
    assert keywords.keyword_yield(_posts(spark, [("x", None)]), none).count() == 0


def test_author_influence(spark, sf001):
    rows = reads.author_influence(spark, sf001).collect()
    value = {r.user: r.influence for r in rows}
    links = [(r.a, r.b) for r in reads.status_source(spark, sf001).selectExpr("user_name a", "retweeted_status.user_name b").collect()
             if r.a is not None and r.b is not None and r.a != r.b]
    assert value.keys() == {name for link in links for name in link} and len(rows) == len(value)
    sent = {}
    for a, _ in links:
        sent[a] = sent.get(a, 0) + 1
    rest = sum(v for name, v in value.items() if name not in sent)
    want = {name: (0.15 + 0.85 * rest) / len(value) for name in value}
    for a, b in links:
        want[b] += 0.85 * value[a] / sent[a]
    assert value == pytest.approx(want, rel=1e-8)
    assert sum(value.values()) == pytest.approx(1)


def test_numbered_reports_leave_no_staging_folders(spark, sf001):
    root = Path(urlparse(checkpoint_root(spark)).path).parent
    before = set(root.rglob("stage-*"))
    rows = [r.pos for r in number_rows(spark.range(1000, numPartitions=7), [F.desc("id")]).orderBy(F.desc("id")).collect()]
    assert rows == list(range(1, 1001))
    assert reads.full_report(spark, sf001).count() > 0
    assert set(root.rglob("stage-*")) == before


def test_author_influence_without_links(spark):
    assert authors.author_influence(_posts(spark, [("x", None)])).count() == 0
