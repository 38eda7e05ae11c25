"""Pack documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, which is what attention inside documents costs). The
pieces go in order of falling length, each to the open sequence that satisfies
every capacity and leaves the smallest weighted norm of what remains.

Pieces are spread at random over groups of bounded size and every group is
packed by itself; only a group's last sequences stay partly empty. Whole-length
pieces are sequences of their own and join no group.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import flagged_id, small_batches, staged, table
from .tokens import tokenizer_path, word_tokens
from .words import slices, with_nulls

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces that one task packs together, on average.
GROUP_PIECES = 4000


def pieces(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
           with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut only what is longer than ``length``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, ``ids`` (little-endian unsigned 32-bit). Each document ends with
    ``end_id``; a null or empty text is that id alone. Repeated rows are
    documents of their own; a null id stays null.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_tokens(tokenizer or tokenizer_path())
        for pdf in slices(batches):
            flat, counts = encoder.encode(pdf["text"].tolist())
            ends = np.cumsum(counts)
            rows = []
            for doc, none, a, b in zip(pdf["doc_id"].tolist(), pdf["no_id"].tolist(), (ends - counts).tolist(), ends.tolist(), strict=True):
                ids = np.append(flat[a:b], np.uint32(end_id)).astype("<u4")
                for n, s in enumerate(range(0, len(ids), length)):
                    raw = ids[s:s + length].tobytes()
                    rows.append((doc, none, n, s, len(raw) // 4, zlib.crc32(raw), *([raw] if with_ids else [])))
            out = pd.DataFrame(rows, columns=["doc_id", "no_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])
            out["doc_id"] = with_nulls(out["doc_id"], out.pop("no_id"))
            yield out

    small_batches(docs.sparkSession)
    return docs.select(*flagged_id(), "text").mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def best_fit(length: np.ndarray, capacity: tuple[float, float, float],
             weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths given in falling order: each one's bin and its offset there."""
    need = np.stack([length, np.ones(len(length)), length.astype(float) ** 2]) / np.array(capacity)[:, None]
    room = np.ones((3, len(length) + 1))
    scale = np.array(weights)[:, None]
    bins, offset, used, first = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64), 0, 0
    filled = np.zeros(len(length) + 1, np.int64)
    least = need[:, -1] if len(length) else None
    tolerance = 1e-12
    open_ = np.zeros(0, np.int64)
    for i in range(len(length)):
        left = room[:, open_] - need[:, i:i + 1]
        fits = (left >= -tolerance).all(axis=0)
        if fits.any():
            at = open_[np.where(fits, (scale * left**2).sum(axis=0), np.inf).argmin()]
        else:
            at, used = used, used + 1
            open_ = np.append(open_, at)
        room[:, at] -= need[:, i]
        bins[i], offset[i] = at, filled[at]
        filled[at] += length[i]
        if (room[:, at] < least - tolerance).any():  # not even the shortest piece fits any more
            open_ = open_[open_ != at]
    return bins, offset


def pack(parts: DataFrame, length: int = SEQUENCE_TOKENS, max_documents: int | None = None,
         max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.05, 0.05),
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (as from ``pieces``).

    ``max_documents`` and ``max_attention`` bind only if given. A piece whose
    own attention cost exceeds the limit gets a sequence of its own.
    """
    capacity = (length, max_documents or length, max_attention or length**2)
    alone = (F.col("length") >= length) | (F.col("length") * F.col("length") > capacity[2])
    short = parts.filter(~alone)
    groups = max(1, -(-short.count() // group_pieces))
    schema = parts.schema.simpleString()[7:-1] + ", sequence_id: bigint, offset: bigint"

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        order = ["length", *[c for c in ("doc_id", "piece", "ids_crc32") if c in pdf]]
        pdf = pdf.sort_values(order, ascending=False, kind="stable")
        pdf["doc_id"] = with_nulls(pdf["doc_id"], pdf.pop("no_id"))
        bins, offset = best_fit(pdf["length"].to_numpy(np.int64), capacity, weights)
        return pdf.drop(columns="__group").assign(sequence_id=(bins * groups + key[0]) * 2, offset=offset)

    # Even ids are packed sequences, odd ones hold a single piece.
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(5)), F.lit(groups)).alias("__group")
    packed = (short.select(*flagged_id(), *[c for c in short.columns if c != "doc_id"], group)
              .groupBy("__group").applyInPandas(run, schema.replace(":", " ")))
    single = parts.filter(alone).withColumn("sequence_id", F.monotonically_increasing_id() * 2 + 1).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(single)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of ``documents`` with its place in sequences of 4096 tokens."""
    return pack(staged(pieces(table(spark, root, "documents"))))
