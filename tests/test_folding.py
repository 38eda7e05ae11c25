"""Case-insensitive matching against a character-by-character Python check."""

import random

from exitpulse import schemas
from exitpulse.operators import tagging

# Letters whose case behaviour differs between simple and full mappings or
# between upper- and lower-casing (dotted/dotless i, long s, sigma forms,
# Kelvin sign, micro sign, sharp s), mixed with plain letters and separators.
ALPHABET = list("abcikspxyzABCIKSPXYZ_ ,") + ["İ", "ı", "ſ", "ς", "σ", "Σ", "K", "µ", "μ", "ß", "é", "É"]


def _simple_upper(c):
    u = c.upper()
    return u if len(u) == 1 else c


def _simple_lower(c):
    if c == "İ":
        return "i"
    lo = c.lower()
    return lo if len(lo) == 1 else c


def _same(a, b):
    return (a == b or _simple_upper(a) == _simple_upper(b) or _simple_lower(a) == _simple_lower(b)
            or _simple_lower(_simple_upper(a)) == _simple_lower(_simple_upper(b)))


def _contains(hay, kw):
    if hay is None or not kw:
        return False
    n = len(kw)
    return any(all(_same(hay[i + j], kw[j]) for j in range(n)) for i in range(len(hay) - n + 1))


def _expected(text, tags, dictionary):
    joined = ",".join(tags) if tags is not None else None
    labels = sorted({c for c, k in dictionary if _contains(text, k) or _contains(joined, k)})
    return labels or None


def test_tagging_matches_character_rules(spark):
    rng = random.Random(20251020)

    def word(lo, hi):
        return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(lo, hi)))

    dictionary = [(f"L{i % 5}", word(2, 4).strip(" ,") or "ab") for i in range(12)]
    rows = []
    for i in range(400):
        text = None if i % 17 == 0 else word(0, 40)
        tags = None if i % 5 == 0 else [word(1, 6) for _ in range(rng.randint(0, 3))]
        rows.append((i, text, tags))
    posts = spark.createDataFrame(
        [(i, None, t, h, "u", 0, 0, False, False, None) for i, t, h in rows], schemas.STATUSES)
    kw = spark.createDataFrame(dictionary, schemas.COUNTRY_KEYWORDS)
    got = {r["status_id"]: r["countries"] for r in tagging.tag_countries(posts, kw).collect()}
    mismatches = [(t, h, got[i], _expected(t, h, dictionary)) for i, t, h in rows
                  if got[i] != _expected(t, h, dictionary)]
    assert not mismatches, mismatches[:5]
