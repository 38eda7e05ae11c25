"""Ranked search against a score of every document. All texts are made up for the tests."""

import collections
import math
import random
import re

import pytest

from exitpulse.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items, best):
    vectors = [(i, collections.Counter(terms(t))) for i, t in docs]
    total = sum(sum(v.values()) for _, v in vectors)
    n = sum(bool(v) for _, v in vectors)
    held = collections.Counter(t for _, v in vectors for t in v)
    wanted = collections.defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms(t))
    out = {}
    for item, words in wanted.items():
        scored = []
        for i, v in vectors:
            m = 10 + 90 * sum(v.values()) * n // total if v else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (1_000_000_000 * v[t] // (1000 * v[t] + 8 * m))
                        for t in words if v[t])
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        out[item] = [(rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:best], 1)]
    return out


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Éa", "ñ", "你好"]
    word = lambda: vocabulary[min(int(rng.expovariate(0.02)), len(vocabulary) - 1)]
    texts = [" ".join(word() for _ in range(rng.randrange(1, 80))) for _ in range(400)]
    texts += texts[:30] * 3 + [texts[0]] * 40 + [t + " w1" for t in texts[:30]] + ["", None, "---", "w299 " * 500, "w1", "w1 w2", "w1 w2 w3", "W1_w2-w3"]
    rng.shuffle(texts)
    docs = [(i * 3 if i % 97 else None, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(texts[rng.randrange(len(texts))].split()[:25]) if i % 7 and texts[i] else "w1 w1 W2.w3") for i in range(25)]
    return docs, items + [(30, "unheard of"), (31, None), (32, ""), (5, "w7 w8"), items[3], (33, "w299 ñ Éa")]


@pytest.mark.parametrize("seed,entries,step,block", [(1, 1_000_000, 512, 8_000_000), (2, 500, 3, 1500), (3, 4000, 1, 8_000_000)])
def test_search_matches_scores_of_all(spark, monkeypatch, seed, entries, step, block):
    for name, value in (("TRIE_ENTRIES", entries), ("STEP", step), ("BLOCK_BYTES", block)):
        monkeypatch.setattr(search, name, value)
    docs, items = made_up(seed)
    out = collections.defaultdict(list)
    for r in search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame([(*x, "clash") for x in items], "item_id long, text string, score string")).collect():
        out[r.item_id].append((r.rank, r.doc_id, r.score))
    expected = {i: rows for i, rows in plain(docs, items, 10).items() if rows}
    assert {i: sorted(rows) for i, rows in out.items()} == expected


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.search(docs, items).count() == 0
    assert search.search(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
