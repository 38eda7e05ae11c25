"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1. For each place of the code a binary
classifier over hashed byte trigrams predicts the sign, and the language whose
codeword has the smallest weighted loss wins. With more places than needed, a
few wrong signs do not change the answer. A text whose two best languages are
almost level is flagged as ambiguous.

The classifiers are log-odds of trigram frequencies, fitted on a bounded sample
of labelled texts per language; prediction reads whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import small_batches, table
from .words import slices

FEATURES = 1 << 14
#: Expected number of training texts per language; the rest of the labelled rows isn't needed.
TRAIN_TEXTS = 4000
UNKNOWN = "und"
#: A lead below this share of certainty flags a text as ambiguous.
AMBIGUOUS = 0.1

_WORD_CHAR = re.compile(r"[^\W\d_]")
# Everything in ASCII that isn't a letter separates words.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def has_letter(text: str | None) -> bool:
    return text is not None and any(m[0].isalpha() for m in _WORD_CHAR.finditer(text))


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of all texts in order, and where each text starts; runs of separators don't count."""
    raw = [b" " + (t or "").lower().encode("utf-8", "replace") + b"  " for t in texts]
    start = np.cumsum([0] + [len(r) for r in raw])
    b = _FOLD[np.frombuffer(b"".join(raw), np.uint8)]
    h = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(18)
    keep = (b[1:-1] != 32)
    keep[start[1:-1] - 1] = False
    keep[start[1:-1] - 2] = False
    return h[keep], np.concatenate([[0], np.cumsum(keep)])[np.minimum(start, len(keep))]


def codewords(n: int, seed: int = 11) -> np.ndarray:
    """Signs per language: all different splits for up to six languages, else the best-spread of seeded random codes."""
    if n < 2:
        return np.zeros((n, 0))
    if n <= 6:
        places = [[1 if i == 0 or not (split >> (i - 1)) & 1 else -1 for i in range(n)] for split in range(1, 2 ** max(n - 1, 0))]
        return np.array(places, float).reshape(-1, n).T
    rng, best, spread = np.random.default_rng(seed), None, -1
    width = int(np.ceil(10 * np.log2(n)))
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, width))
        apart = ((width - code @ code.T) / 2 + width * np.eye(n)).min()
        if apart > spread and (np.abs(code.sum(axis=0)) < n).all():
            best, spread = code, apart
    return best


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray      #: languages x places
    weights: np.ndarray   #: places x features, scaled so that a typical text scores about +-1
    trust: np.ndarray     #: weight of each place's loss

    @classmethod
    def fit(cls, languages: list[str], counts: np.ndarray) -> Model:
        code = codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        weights, trust = [], []
        for sign in code.T:
            odds = np.log(share[sign > 0].mean(axis=0)) - np.log(share[sign < 0].mean(axis=0))
            margin = share @ odds
            # The threshold lies midway between the closest languages of both sides.
            middle = (margin[sign > 0].min() + margin[sign < 0].max()) / 2
            scale = np.abs(margin - middle).mean() or 1.0
            weights.append((odds - middle) / scale)
            trust.append(max(1e-3, ((margin - middle) * sign).min() / scale))
        return cls(languages, code, np.array(weights, np.float32).reshape(-1, counts.shape[1]), np.array(trust) / (sum(trust) or 1.0))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, certainty from 0 to 1, and lead over the second language, per text."""
        grams, start = trigrams(texts)
        n = np.diff(start)
        if not len(self.languages):
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        margins = np.zeros((len(texts), len(self.weights)))
        for i, w in enumerate(self.weights):
            total = np.concatenate([[0.0], np.cumsum(w[grams], dtype=np.float64)])
            margins[:, i] = (total[start[1:]] - total[start[:-1]]) / np.maximum(n, 1)
        loss = np.exp(-np.clip(margins[:, None, :] * self.code, -4, 4)) @ self.trust
        # A few trigrams prove less than many.
        weight = np.exp(-loss * (4 * np.sqrt(n / (n + 10.0)))[:, None])
        chance = weight / weight.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        order = np.sort(chance, axis=1)
        lead = order[:, -1] - order[:, -2] if chance.shape[1] > 1 else order[:, -1]
        known = np.array([has_letter(t) for t in texts], bool)
        name = [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist(), strict=True)]
        return name, np.where(known, order[:, -1], 0.0), np.where(known, lead, 0.0)


def train(labelled: DataFrame, most: int = TRAIN_TEXTS) -> Model:
    """Fit a model on rows (``text``, ``lang``, any ``id`` that spreads the sample).

    About ``most`` texts per language are used, chosen by a hash of the id; rows
    without text or language are left out. No usable row gives a model that
    knows no language. What reaches the driver is one number per language and
    trigram hash.
    """
    small_batches(labelled.sparkSession)
    usable = labelled.filter("text is not null and lang is not null")
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("__n"))
    # One row per language, of which the model holds far more: no text is shuffled by its language.
    chosen = (usable.join(F.broadcast(sizes), "lang")
              .filter(F.pmod(F.xxhash64("id", F.lit(29)), F.lit(1_000_000)) < F.lit(1e6 * most) / F.col("__n"))
              .select("lang", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for pdf in slices(batches):
            grams, start = trigrams(pdf["text"].tolist())
            for lang, at in pdf.groupby("lang").indices.items():
                own = np.concatenate([grams[start[i]:start[i + 1]] for i in at])
                total[lang] = total.get(lang, 0) + np.bincount(own, minlength=FEATURES)
        for lang, n in total.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "gram": seen, "n": n[seen]})

    sums = chosen.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique().tolist())
    counts = np.zeros((len(languages), FEATURES))
    counts[[languages.index(x) for x in sums["lang"]], sums["gram"].to_numpy(int)] = sums["n"]
    return Model.fit(languages, counts)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0. All other
    columns stay; columns of the three new names are replaced.
    """
    small_batches(docs.sparkSession)
    added = ["lang_pred", "score", "ambiguous"]
    kept = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [shared.value.predict(s["text"].tolist()) for s in slices(iter([texts.to_frame("text")]))]
            lang = [x for p in parts for x in p[0]]
            lead = np.concatenate([p[2] for p in parts] or [np.zeros(0)])
            yield pd.DataFrame({"lang_pred": lang, "score": np.concatenate([p[1] for p in parts] or [np.zeros(0)]),
                                "ambiguous": (lead < AMBIGUOUS) & (np.array(lang, object) != UNKNOWN)})

    return kept.withColumn("__found", predict(F.col("text"))).select(*[kept[c] for c in kept.columns], "__found.*")


def fold(doc_id: Column) -> Column:
    """Held-out fold of a document: CRC-32 of its id as text, modulo 3; fold 1 is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every row of ``documents``; a third is held out from training."""
    docs = table(spark, root, "documents")
    model = train(docs.filter(fold(F.col("doc_id")) != 1).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify(docs.select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "text"), model).drop("text")
