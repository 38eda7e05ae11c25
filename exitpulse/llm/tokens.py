"""Token ids for many texts at once, from a byte-pair vocabulary with word ends.

Such vocabularies drop white space and never merge across it, so the ids of a
text are the ids of its words. Each distinct word of a slice is looked up once;
new words of plain Latin characters are merged together, many words in one array
operation, by the merge table of the vocabulary file. Words with any other
character go through the tokenizers library itself. The ids are the library's.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex

from .words import split_words

#: Words a task remembers; it starts afresh beyond that, which costs time only.
CACHE_WORDS = 1_000_000
_PLAIN = regex.compile(r"(?!.*<\|)[!-~À-ÖØ-öø-ÿ]{1,40}")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\n")
_NO_MERGE = np.int32(2**31 - 1)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class KnownIds:
    """Token ids by 64-bit key, all in arrays: a million entries take some 40 MB and leave no trace once dropped."""

    def __init__(self):
        self.keys, self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool, self.filled = np.zeros(4096, np.uint32), 0

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Which of ``keys`` have no entry."""
        if not len(self.keys):
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        """Enter distinct new ``keys``; ``ids`` holds ``size`` ids for each, in the same order."""
        while self.filled + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, self.pool])
        self.pool[self.filled:self.filled + len(ids)] = ids
        begin = self.filled + np.cumsum(size) - size
        self.filled += len(ids)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.begin, self.size = (np.insert(old, at, new[order]) for old, new in (
            (self.keys, keys), (self.begin, begin), (self.size, size)))

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``keys`` in order, and how many each has."""
        at = np.searchsorted(self.keys, keys)
        size = self.size[at].astype(np.int64)
        ends = np.cumsum(size)
        return self.pool[np.arange(int(size.sum())) + np.repeat(self.begin[at] - ends + size, size)], size


class WordTokens:
    """Ids of whole texts under one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        # Byte-level alphabet: printable bytes stand for themselves, the others follow from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = iter(range(256, 512))
        char = [chr(b) if b in set(shown) else chr(next(other)) for b in range(256)]
        self.inner = np.array([vocab[c] for c in char], np.int32)
        self.last = np.array([vocab[c + end] for c in char], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        key = np.array([vocab[a] << 16 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(key, kind="stable")
        self.keys, self.ranks = key[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.words, self.pieces = KnownIds(), KnownIds()

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) << 16 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (b >= 0), self.ranks[at], _NO_MERGE)

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Byte-pair merging of many pieces of similar length: always the lowest rank, leftmost first.

        Returns the number of ids of each piece, and all ids in order.
        """
        raw = [p.encode() for p in pieces]
        length = np.array([len(r) for r in raw])
        width = int(length.max()) + 1
        b = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raw), np.uint8).reshape(-1, width)
        col = np.arange(width)
        ids = np.where(col < length[:, None] - 1, self.inner[b], np.where(col == length[:, None] - 1, self.last[b], -1)).astype(np.int32)
        rank = self._rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        open_, done = np.arange(len(ids)), ids.copy()
        while len(open_):
            at = rank.argmin(axis=1)
            row = np.arange(len(ids))
            low = rank[row, at]
            go = low < _NO_MERGE
            done[open_[~go]] = ids[~go]
            if not go.all():
                ids, rank, at, low, open_ = ids[go], rank[go], at[go], low[go], open_[go]
                row = np.arange(len(ids))
            if not len(open_):
                break
            after = col[:-1] > at[:, None]
            ids[:, :-1] = np.where(after, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ids[row, at] = self.merged[low]
            rank[:, :-1] = np.where(after[:, :-1], rank[:, 1:], rank[:, :-1])
            rank[:, -1] = _NO_MERGE
            right = np.minimum(at + 1, width - 1)
            rank[row, at] = self._rank(ids[row, at], ids[row, right])
            left = np.flatnonzero(at > 0)
            rank[left, at[left] - 1] = self._rank(ids[left, at[left] - 1], ids[left, at[left]])
        return (done >= 0).sum(axis=1), done[done >= 0]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        plain = np.array([bool(_PLAIN.fullmatch(w)) for w in words])
        found = _PIECES.findall("\n".join([w.lower() for w, p in zip(words, plain.tolist(), strict=True) if p] + [""]))
        keys = np.fromiter(map(hash, found), np.int64, len(found))
        between = keys == hash("\n")
        distinct, first = np.unique(keys, return_index=True)
        new = first[self.pieces.missing(distinct) & ~between[first]]
        new = new[np.argsort([len(found[i]) for i in new.tolist()], kind="stable")]
        for a in range(0, len(new), 20_000):
            some = new[a:a + 20_000]
            self.pieces.add(keys[some], *self._merge([found[i] for i in some.tolist()]))
        if plain.any():
            ids, size = self.pieces.get(keys[~between])
            # A word's pieces stand before its line break.
            word = np.cumsum(between)[~between]
            self.words.add(hashes[plain], np.bincount(word, size, int(plain.sum())).astype(np.int64), ids)
        if not plain.all():
            odd = [e.ids for e in self.library.encode_batch([w for w, p in zip(words, plain.tolist(), strict=True) if not p], add_special_tokens=False)]
            self.words.add(hashes[~plain], np.array([len(i) for i in odd]), np.array([i for ids in odd for i in ids], np.uint32))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (unsigned 32-bit), and the number of ids of each text."""
        if len(self.words.keys) > CACHE_WORDS:
            self._forget()
        w = split_words(texts)
        if not len(w.hash):
            return np.zeros(0, np.uint32), np.zeros(len(w.counts), np.int64)
        keys = w.hash.view(np.int64)
        distinct, first = np.unique(keys, return_index=True)
        missing = self.words.missing(distinct)
        if missing.any():
            at = first[missing]
            self._learn(distinct[missing], [w.data[a:b].decode("utf-8", "replace")
                                            for a, b in zip(w.start[at].tolist(), w.end[at].tolist(), strict=True)])
        ids, size = self.words.get(keys)
        return ids, np.diff(np.concatenate([[0], np.cumsum(size)])[w.first])


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of this Python process for ``path``."""
    return WordTokens(path)
