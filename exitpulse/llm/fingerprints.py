"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches.

A text's paragraphs, in parts of a few words, are hashed into cells that hold a
count and sums. Subtracting the cells of two versions leaves what differs, and
peeling off cells with a single entry recovers the digests of the differing
parts. The cells are sized for the expected difference; where peeling fails,
larger ones are tried.

A fingerprint holds every part of its text, in enough cells to be peeled by
itself. Any two fingerprints can therefore be compared exactly without their
texts, however much they differ, and a fingerprint grows with its text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import mix, slices, split_words, stream

PART_WORDS = 4
#: Cells for each entry. With three places an entry, large sketches peel from about 1.22 on.
ROOM = 1.4
#: Expected difference of two versions, as a share of the parts of both: a quarter of the text is new.
EXPECTED = 0.3
_HASHES = 3
#: Most rounds of peeling; a sketch that isn't empty by then counts as failed.
_ROUNDS = 1000
_CELL = np.dtype([("count", "<i2"), ("check", "<u4"), ("digest", "<u8")])
_LOW = np.uint64(0xFFFFFFFF)


@dataclass
class Cells:
    """Sketches of many documents, one after the other. Sums are modulo 2**64, those of checks modulo 2**32."""

    third: np.ndarray    #: cells in one third of each sketch
    count: np.ndarray
    digest: np.ndarray
    check: np.ndarray

    def __sub__(self, other: Cells) -> Cells:
        return Cells(self.third, self.count - other.count, self.digest - other.digest, self.check - other.check)

    def first(self) -> np.ndarray:
        """Each sketch's first cell."""
        return _HASHES * (np.cumsum(self.third) - self.third)


def _thirds(entries: np.ndarray) -> np.ndarray:
    return np.ceil(entries * (ROOM / _HASHES)).astype(np.int64) + 2


def _check(digest: np.ndarray) -> np.ndarray:
    return mix(digest + np.uint64(1)).astype(np.uint32)


def _places(digest: np.ndarray, third: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """One cell in each third."""
    size = third.astype(np.uint64)
    parts = (digest >> np.uint64(32), digest & _LOW, mix(digest + np.uint64(1)) >> np.uint64(32))
    return [first + i * third + ((x * size) >> np.uint64(32)).astype(np.int64) for i, x in enumerate(parts)]


def insert(doc: np.ndarray, digest: np.ndarray, third: np.ndarray) -> Cells:
    """Sketch the digests of some documents; ``doc`` names each one's row, ``third`` a third of each row's cells."""
    size = _HASHES * int(third.sum())
    out = Cells(third, *(np.zeros(size, t) for t in (np.int64, np.uint64, np.uint32)))
    check = _check(digest)
    for at in _places(digest, third[doc], out.first()[doc]):
        out.count += np.bincount(at, minlength=size)
        np.add.at(out.digest, at, digest)
        np.add.at(out.check, at, check)
    return out


def peel(cells: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what sketches hold: row, digest and sign of each entry, and which rows came out whole."""
    count, digest, check = (x.copy() for x in (cells.count, cells.digest, cells.check))
    third, first = cells.third, cells.first()
    owner = np.repeat(np.arange(len(third)), _HASHES * third)
    mark = np.zeros(len(count), np.int64)
    none = np.zeros(0, np.int64)
    rows, digests, signs = [none], [none.astype(np.uint64)], [none]
    at = np.flatnonzero(np.abs(count) == 1)
    for _ in range(_ROUNDS):
        sign = count[at]
        value = np.where(sign > 0, digest[at], -digest[at])
        sure = (np.abs(sign) == 1) & (_check(value) == np.where(sign > 0, check[at], -check[at]))
        at, value, sign = at[sure], value[sure], sign[sure]
        row = owner[at]
        places = _places(value, third[row], first[row])
        own = (places[0] == at) | (places[1] == at) | (places[2] == at)
        # An entry may be alone in several cells. One for each first place goes now, others in the next round.
        turn = np.arange(len(at))
        mark[places[0][own]] = turn[own]
        now = own & (mark[places[0]] == turn)
        if not now.any():
            break
        later = at[own & ~now]
        row, value, sign, places = row[now], value[now], sign[now], [p[now] for p in places]
        signed = np.where(sign > 0, value, -value)
        signed_check = np.where(sign > 0, _check(value), -_check(value))
        for place in places:
            np.subtract.at(count, place, sign)
            np.subtract.at(digest, place, signed)
            np.subtract.at(check, place, signed_check)
        rows.append(row), digests.append(value), signs.append(sign)
        at = np.concatenate([*places, later])
    whole = np.ones(len(third), bool)
    whole[owner[(count != 0) | (digest != 0)]] = False
    return np.concatenate(rows), np.concatenate(digests), np.concatenate(signs), whole


def paragraph_parts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text index and digest of every part; the second equal part of a text has another digest than the first."""
    w = split_words(texts)
    n = len(w.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lines = np.concatenate([[0], np.cumsum(np.frombuffer(w.data, np.uint8) == 10)])[w.start]
    new_line = np.diff(lines, prepend=-1) > 0
    line_start = np.maximum.accumulate(np.where(new_line, np.arange(n), 0))
    place = (np.arange(n) - line_start) % PART_WORDS
    starts = np.flatnonzero(place == 0)
    digest = mix(np.add.reduceat(w.hash * stream(9, PART_WORDS)[place], starts))
    doc = w.doc[starts]
    # Equal parts of a text have equal keys and so come together.
    key = digest + doc.astype(np.uint64) * stream(10, 1)
    order = np.argsort(key)
    key = key[order]
    again = np.zeros(len(key), bool)
    again[1:] = key[1:] == key[:-1]
    turn = np.arange(len(key))
    repeat = (turn - np.maximum.accumulate(np.where(again, 0, turn)))[again]
    digest[order[again]] = mix(digest[order[again]] + repeat.astype(np.uint64))
    return doc, digest


#: Text index and digest of every part of some texts.
Parts = tuple[np.ndarray, np.ndarray]


def _of_rows(parts: Parts, rows: np.ndarray, docs: int) -> Parts:
    """The parts of the texts in ``rows``, which get the indexes 0, 1, ..."""
    if len(rows) == docs:
        return parts
    own = np.full(docs, -1)
    own[rows] = np.arange(len(rows))
    doc = own[parts[0]]
    return doc[doc >= 0], parts[1][doc >= 0]


def _printed(parts: Parts, docs: int) -> list[str]:
    """Sketches that peel by themselves, larger ones for the texts that failed before."""
    out, rows, third = [""] * docs, np.arange(docs), _thirds(np.bincount(parts[0], minlength=docs))
    while len(rows):
        made = insert(*_of_rows(parts, rows, docs), third)
        whole = peel(made)[3]
        cells = np.zeros(len(made.count), _CELL)
        cells["count"], cells["check"], cells["digest"] = made.count, made.check, made.digest
        first = made.first()
        for i in np.flatnonzero(whole).tolist():
            out[rows[i]] = base64.b64encode(cells[first[i]:first[i] + _HASHES * third[i]].tobytes()).decode()
        rows, third = rows[~whole], third[~whole] * 5 // 4 + 1
    return out


def _load(prints: list[str]) -> Parts:
    """Everything that fingerprints hold."""
    raw = [base64.b64decode(p) for p in prints]
    cells = np.frombuffer(b"".join(raw), _CELL)
    third = np.array([len(r) for r in raw], np.int64) // (_CELL.itemsize * _HASHES)
    return peel(Cells(third, cells["count"].astype(np.int64), cells["digest"].astype(np.uint64), cells["check"].astype(np.uint32)))[:2]


def differences(a: Parts, b: Parts, docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, digest and sign (1: only in ``a``) of every part in which two versions of ``docs`` texts differ."""
    total = np.bincount(a[0], minlength=docs) + np.bincount(b[0], minlength=docs)
    rows, third, found = np.arange(docs), _thirds(total * EXPECTED), []
    while len(rows):
        row, digest, sign, whole = peel(insert(*_of_rows(a, rows, docs), third) - insert(*_of_rows(b, rows, docs), third))
        out = whole[row]
        found.append((rows[row[out]], digest[out], sign[out]))
        rows, third = rows[~whole], third[~whole] * 4
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip((none, none.astype(np.uint64), none), *found, strict=True))


def _alike(a: Parts, b: Parts, docs: int) -> np.ndarray:
    total = np.bincount(a[0], minlength=docs) + np.bincount(b[0], minlength=docs)
    return 1 - np.bincount(differences(a, b, docs)[0], minlength=docs) / np.maximum(total, 1)


def fingerprints_of(texts: list[str | None]) -> list[str]:
    """One printable fingerprint per text."""
    return _printed(paragraph_parts(texts), len(texts))


def likeness_of(a: list[str], b: list[str]) -> np.ndarray:
    """Share of common parts (1: equal, 0: nothing in common) per pair of fingerprints; two empty texts are alike."""
    return _alike(_load(a), _load(b), len(a))


def changed_parts(old: str | None, new: str | None) -> tuple[set[int], set[int]]:
    """Digests of the parts that only the old and only the new version of a text have."""
    _, found, sign = differences(paragraph_parts([old]), paragraph_parts([new]), 1)
    return set(found[sign > 0].tolist()), set(found[sign < 0].tolist())


def _slices(columns: tuple[pd.Series, ...]) -> Iterator[list[list[str | None]]]:
    """Cut columns of texts into slices that are bounded in every column."""
    frame = pd.DataFrame({str(i): c.to_numpy() for i, c in enumerate(columns)}, dtype=object)
    parts = iter([frame])
    for name in frame.columns:
        parts = slices(parts, name)
    for part in parts:
        yield [part[name].tolist() for name in frame.columns]


@F.pandas_udf(T.StringType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of a text column; a null text counts as empty."""
    for batch in texts:
        yield pd.Series([x for part, in _slices((batch,)) for x in fingerprints_of(part)], dtype=object)


@F.pandas_udf(T.StructType().add("prints", T.ArrayType(T.StringType())).add("likeness", T.ArrayType(T.DoubleType())))
def fingerprints_of_versions(versions: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """Fingerprints of two or more text columns, and the likeness of the first column's to each other one's.

    One Python worker does both steps, so parts are hashed once and texts are
    handed over once. A null text counts as empty.
    """
    for texts in versions:
        prints, near = [], []
        for columns in _slices(texts):
            n = len(columns[0])
            parts = [paragraph_parts(c) for c in columns]
            prints += map(list, zip(*[_printed(p, n) for p in parts], strict=True))
            near += map(list, zip(*[_alike(parts[0], p, n).tolist() for p in parts[1:]], strict=True))
        yield pd.DataFrame({"prints": prints, "likeness": near})


@F.pandas_udf(T.DoubleType())
def likeness(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Likeness of two fingerprint columns; null where one is null."""
    for a, b in pairs:
        out = np.full(len(a), np.nan)
        known = (a.notna() & b.notna()).to_numpy()
        out[known] = [x for part in _slices((a[known], b[known])) for x in likeness_of(*part)]
        yield pd.Series(out).where(known, None)
