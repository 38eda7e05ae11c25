"""Vectorised word splitting and hashing for Arrow batches of texts.

Words are maximal runs of characters other than the six ASCII white-space
characters, so splitting UTF-8 bytes and splitting characters agree. Hashes are
64-bit, depend on nothing but the bytes, and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; bounds a task's memory whatever the batch size.
SLICE_BYTES = 2_000_000
#: Bytes of words hashed in one step, whose working arrays take some 50 bytes for each.
HASH_BYTES = 1 << 17

_GOLDEN = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` pseudo-random odd 64-bit multipliers for ``seed``."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64((seed * 1_000_003) % 2**63)
    return mix(steps * np.uint64(_GOLDEN)) | np.uint64(1)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = stream(1, 256)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = stream(2, 4096)


def _places(n: int) -> np.ndarray:
    global _PLACE
    if n > len(_PLACE):
        _PLACE = stream(2, 1 << int(n).bit_length())
    return _PLACE


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hash the words ``data[start:end]``, about ``HASH_BYTES`` at once or one longer word."""
    hashed = np.zeros(len(start), np.uint64)
    if not len(start):
        return hashed
    size = end - start
    places = _places(int(size.max()))
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(size) // HASH_BYTES)) + 1).tolist(), len(size)]
    for i, j in zip(edges, edges[1:], strict=False):
        length = size[i:j]
        begin = np.cumsum(length) - length
        place = np.arange(int(length.sum())) - np.repeat(begin, length)
        at = np.repeat(start[i:j], length) + place
        hashed[i:j] = mix(np.add.reduceat(value[data[at]] * places[place], begin))
    return hashed


@dataclass
class Words:
    """All words of some texts, in order."""

    data: bytes          #: the texts' UTF-8 bytes, each followed by a line break
    doc: np.ndarray      #: index of each word's text
    start: np.ndarray    #: first byte of each word in ``data``
    end: np.ndarray      #: byte after each word
    hash: np.ndarray     #: 64-bit hash of each word
    counts: np.ndarray   #: words per text
    first: np.ndarray    #: index of each text's first word (texts + 1 entries)


def split_words(texts: Iterable[str | None], fold_case: bool = False, inside: np.ndarray | None = None) -> Words:
    """Split and hash; a null text has no words. ``fold_case`` maps A-Z to a-z.

    ``inside`` says for each of the 256 byte values whether it belongs to a word,
    where words are others than those between white space; a line break must not.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = b"\n".join([*raw, b""])
    if not data:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none, none.astype(np.uint64), none, np.zeros(1, np.int64))
    b = np.frombuffer(data, np.uint8)
    within = (~_SPACE if inside is None else inside)[b]
    edge = np.flatnonzero(np.diff(within, prepend=False, append=False))
    start, end = edge[::2], edge[1::2]
    ends = np.cumsum([len(r) + 1 for r in raw])
    doc = np.searchsorted(ends, start, side="right")
    hashed = _hashes(b, start, end, _BYTE_FOLDED if fold_case else _BYTE)
    counts = np.bincount(doc, minlength=len(raw)).astype(np.int64)
    return Words(data, doc, start, end, hashed, counts, np.concatenate([[0], np.cumsum(counts)]))


def windows(words: Words, size: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i, c in enumerate(stream(seed, size)):
        total += words.hash[i:i + n] * c
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1:])
    return mix(total[at]), at


def with_nulls(ids: pd.Series, missing: pd.Series) -> pd.Series:
    """Ids as Spark gets them back, null where ``missing``.

    Pandas turns whole numbers beside a null into floating-point ones, so a null
    id has to travel as a number and a flag.
    """
    return ids.astype("Int64").mask(missing.astype(bool))


def slices(batches: Iterator[pd.DataFrame], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pd.DataFrame]:
    """Cut batches so that a slice holds about ``limit`` characters, or one longer text."""
    for pdf in batches:
        size = pdf[column].str.len().fillna(0).to_numpy(np.int64) + 1
        group = np.cumsum(size) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(pdf)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield pdf.iloc[a:b].reset_index(drop=True)


def arrow_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.Table]:
    """Cut Arrow batches so that a slice holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        edges = [0, *(np.flatnonzero(np.diff(np.cumsum(size) // limit)) + 1), batch.num_rows]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield pa.Table.from_batches([batch.slice(a, b - a)])
