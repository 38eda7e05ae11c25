"""Secret scans against plain regular expressions. All credentials here are made up for the tests."""

import re

from pyspark.sql import functions as F

from exitpulse.llm import secrets

HEX = "0123456789abcdef01234567"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.I)
LIVE = "Zq8rT1vWx3Ky7Lm2Np9d"


def base(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def text_of(found):
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in found)


TEXTS = [
    f"🙂é PASSWORD = '{HEX}' and {HEX}", "secret:token:abcdefgh token=ab secret=abcdef", "api_key=12345 apikey: \"123456\" passwd=====x",
    f"AKIA{'A1' * 8} AKIAAKIA{'B' * 11} AKIA{'C' * 15} xAKIA{'D' * 30}", None, "", "token=", f"{HEX}", f"{HEX[:23]} g{HEX}g{HEX}",
    "password=abcdef", "password=abcdef", "no secrets\n here", "token=aaaaaa " * 300,
]


def test_base_spans_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i if i else None, t, "o", "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, owner string, value string")
    rows = {r.doc_id: r for r in secrets.scan(docs, F.col("owner"), F.col("doc_id")).collect()}
    assert len(rows) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        r, found = rows[i or None], base(t)
        assert r.base == text_of(found), t
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == n for _, k, _ in found) for n in range(3)]


def test_ownership_separates_copies_from_live_values(spark, monkeypatch):
    copied = "Ab1Cd2Ef3Gh4Ij5Kl6Mn7"
    texts = [("a", f"x {LIVE} y"), ("a", f"{LIVE}"), *[(o, f"see {copied}") for o in "abcd"], (None, "https://me:s3cretPassw0rd@host/"),
             ("a", f"token={LIVE}"), ("b", "averyveryverylongwordwithoutdigits and/a/path/of/many/parts/in/it"),
             ("c", "-----BEGIN RSA PRIVATE KEY-----\nMIIabcdefgh123\n-----END RSA PRIVATE KEY-----"), ("d", "ghp_abcdefgh0123456789xyz")]
    docs = spark.createDataFrame([(i, t, o) for i, (o, t) in enumerate(texts)], "doc_id long, text string, source string")
    for frequent in (1 << 16, 2):
        monkeypatch.setattr(secrets, "FREQUENT", frequent)
        got = {r.doc_id: r.spans for r in secrets.scan(docs, F.col("source"), F.col("doc_id")).collect()}
        assert got == {0: "mixed:2:22", 1: "mixed:0:20", 2: "", 3: "", 4: "", 5: "", 6: "address:0:26", 7: "assign:0:26", 8: "",
                       9: "private:0:47", 10: "prefix:0:25"}


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert secrets.scan(none, F.col("source"), F.col("doc_id")).count() == 0
