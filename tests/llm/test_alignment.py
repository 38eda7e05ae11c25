"""Token alignment against a plain version that walks both token lists. All texts are made up for the tests."""

import collections
import os

import pytest

from exitpulse.llm import alignment

TEXTS = [
    "The quick brown fox, don't  stop\nat 12345!", "The quick brown fox", "naïve café – 你好 🙂 Ünïcödé", None, "", " ", "  two  spaces ",
    "a\ttab\r\nline", "</s> <|endoftext|> <unk> [INST]", "x▁y can't be spelled", "The quick brown fox", "zero\u0000byte", "word " * 3000, "a" * 5000,
    "x" + "\n" * 3000 + " y", "two words" + " " * 2500
]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model", "byte_bpe_50k.json")]


def plain(texts, paths):
    """Groups and links of each text, with ids from the libraries' own files."""
    import sentencepiece
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(paths[2])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in shown} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}
    out = []
    for text in texts:
        if not text:
            out.append(("", [], 0, 0))
            continue
        ia, ib = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        wa = [bytes(byte[c] for c in a.id_to_token(i)) for i in ia]
        wb = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ib for p in [b.id_to_piece(i)]]
        if not b"".join(wa) == b"".join(wb) == (" " + text).encode():
            out.append(("", [], 0, 0))
            continue
        groups, links, x, y, ga, gb, i, j = [], [], 0, 0, [], [], 0, 0
        while i < len(ia):
            links.append((ia[i], ib[j]))
            ea, eb = x + len(wa[i]), y + len(wb[j])
            if ea <= eb:
                ga.append(str(ia[i]))
                x, i = ea, i + 1
            if eb <= ea:
                gb.append(str(ib[j]))
                y, j = eb, j + 1
            if x == y:
                groups.append(",".join(ga) + "|" + ",".join(gb))
                ga, gb = [], []
        out.append((";".join(groups), links, len(ia), len(ib)))
    return out


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20])
def test_alignment_matches_plain_version(spark, paths, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    monkeypatch.setattr(alignment, "SLICE_BYTES", 50)
    docs = spark.createDataFrame([(2**60 + i if i != 4 else None, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    groups = alignment.staged(alignment.token_groups(docs, *paths[:2]).withColumn("row", alignment.F.monotonically_increasing_id()))
    strength = {r.row: r for r in alignment.link_strength(groups, alignment.pair_counts(groups)).collect()}
    expected = plain(TEXTS, paths)
    count = collections.Counter(x for _, links, _, _ in expected for x in links)
    most = collections.defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = {r.doc_id: r for r in groups.filter("n_a IS NOT NULL").collect()}
    assert len(rows) == len(TEXTS)
    for i, (text, links, n_a, n_b) in enumerate(expected):
        r = rows[2**60 + i if i != 4 else None]
        assert (r.groups, r.n_a, r.n_b, r.n_groups, r.n_links) == (text, n_a, n_b, len(text.split(";")) if text else 0, len(links))
        s = strength.get(r.row)
        assert (s.n_best if s and s.n_best else 0, s.count_sum if s else 0) == (sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))
    assert sum(not text for text, *_ in expected) == 3


def test_no_rows(spark, paths):
    none = alignment.staged(alignment.token_groups(spark.createDataFrame([], "doc_id long, text string"), *paths[:2]).withColumn("row", alignment.F.lit(0)))
    assert none.count() == 0
    assert alignment.link_strength(none, alignment.pair_counts(none)).count() == 0


def test_white_space_beyond_the_pattern(paths):
    known = alignment.Vocabularies(*paths[:2])
    text = " a" + "\n \t" * 400_000 + "b" + " " * 1_500_000
    short = " a" + "\n \t" * 700 + "b" + " " * 1500
    parts = alignment.LONG_SPACE.split(short)
    assert [len(p) for p in parts] == [2, 2099, 2, 1500, 0]
    rebuilt = [i for k, p in enumerate(parts) if p for i in (known._one_piece if k % 2 else known.first).encode(p)]
    assert rebuilt == known.first.encode(short)
    assert known.first.decode(known._first_ids(text)) == text
