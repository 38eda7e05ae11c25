"""Remove repeated passages with fixed-block anchors.

A passage of ``window`` words that occurs twice holds a whole reference block of
half that length, wherever the blocks of the first text happen to start. So the
non-overlapping blocks of all texts are the index, and every rolling run of
block length probes it. Around the hits all windows are compared exactly, and
every one that also starts earlier is removed; neighbouring ones add up to
maximal repeats.

Neighbouring documents are stored together as compressed slices of bounded size. A
slice sends a hash once however often it occurs there, so a passage in a third of all
documents costs one entry per slice. Slices meet what was found for them in the last
two steps; otherwise only hashes and positions move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import release, staged, table
from .words import Words, arrow_slices, split_words, windows

WINDOW = 20
SLICE_BYTES = 3_000_000
#: Words whose hashes meet in one task.
BUCKET_WORDS = 4_000_000
NO_ID = np.iinfo(np.int64).max


def _packed(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """Slices of ``docs``: a number, and the documents as a compressed Arrow stream, smallest ids first.

    The order is fixed here: word positions stand for places from now on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        for part in arrow_slices(batches, limit=slice_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=options) as out:
                out.write_table(part.sort_by([("doc_id", "ascending"), ("text", "ascending")]))
            yield pa.record_batch({"texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "texts binary").select(F.monotonically_increasing_id().alias("slice"), "texts")


def _unpacked(texts: bytes) -> tuple[pa.Array, Words]:
    """Ids and words of a slice."""
    docs = pa.ipc.open_stream(texts).read_all().combine_chunks()
    return docs["doc_id"].combine_chunks(), split_words(docs["text"].to_pylist())


def _bucket(h: np.ndarray, n: int) -> np.ndarray:
    return ((h >> np.uint64(32)) % np.uint64(n)).astype(np.int64)


def _by_bucket(bucket: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    edge = np.searchsorted(bucket[order], np.arange(n + 1))
    for b in np.flatnonzero(np.diff(edge)):
        yield int(b), order[edge[b]:edge[b + 1]]


def _blocks(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rolling runs of ``size`` words (hash, first word), and which of them are reference blocks."""
    h, at = windows(words, size, seed=size)
    return h, at, (at - words.first[words.doc[at]]) % size == 0


def probes(number: int, texts: bytes, size: int, n: int) -> pd.DataFrame:
    """The distinct runs of a slice: 31 bits of each hash, and a bit for reference blocks."""
    h, _, block = _blocks(_unpacked(texts)[1], size)
    short = (h & np.uint64(0x7FFFFFFF)) << np.uint64(1) | block.astype(np.uint64)
    # One number per run: bucket, hash, block bit. Of equal hashes the last is a block if any is.
    whole = np.unique(_bucket(h, n).astype(np.uint64) << np.uint64(32) | short)
    whole = whole[np.append(whole[1:] >> np.uint64(1) != whole[:-1] >> np.uint64(1), True)] if len(whole) else whole
    edge = np.searchsorted(whole >> np.uint64(32), np.arange(n + 1, dtype=np.uint64))
    low = whole.astype(np.uint32)
    return pd.DataFrame([(b, number, low[edge[b]:edge[b + 1]].tobytes())
                         for b in np.flatnonzero(np.diff(edge)).tolist()], columns=["bucket", "slice", "hashes"])


def hits(pdf: pd.DataFrame) -> pd.DataFrame:
    """Of the runs that meet in a bucket, those that two slices hold and that are a block in one."""
    parts = [np.frombuffer(x, np.uint32) for x in pdf["hashes"]]
    both = np.sort(np.concatenate(parts))
    last = np.append(both[1:] >> 1 != both[:-1] >> 1, True)
    size = np.diff(np.flatnonzero(last), prepend=-1)
    found = both[last][(size > 1) & (both[last] & 1 == 1)] >> 1
    rows = [(b, s, own.astype(np.uint32).tobytes()) for b, s, p in zip(pdf["bucket"], pdf["slice"], parts, strict=True)
            if len(own := (p >> 1)[np.isin(p >> 1, found, assume_unique=True)])]
    return pd.DataFrame(rows, columns=["bucket", "slice", "hashes"])


def candidates(own: pd.DataFrame, found: pd.DataFrame, window: int, n: int) -> pd.DataFrame:
    """The windows around hits: the first of each kind in this slice, and places that are later ones already."""
    doc_ids, words = _unpacked(own["texts"].iloc[0])
    size = window // 2
    h, at, block = _blocks(words, size)
    if not len(h):
        return pd.DataFrame({"bucket": [], "slice": [], "hashes": [], "docs": [], "places": []})
    key = _bucket(h, n).astype(np.uint64) << np.uint64(31) | h & np.uint64(0x7FFFFFFF)
    far = [np.uint64(b << 31) | np.frombuffer(x, np.uint32) for b, x in zip(found["bucket"].tolist(), found["hashes"], strict=True)]
    distinct, where, count = np.unique(key, return_inverse=True, return_counts=True)
    near = np.zeros(len(distinct), bool)
    near[where[block]] = True
    hit = (near & (count > 1) | np.isin(distinct, np.concatenate([np.zeros(0, np.uint64), *far])))[where]
    marks = np.zeros(len(words.hash) + 1, np.int64)
    marks[at[hit] + 1] = 1
    marks = np.cumsum(marks)
    w, start = windows(words, window, seed=window)
    near_hit = marks[start + window - size + 1] > marks[start]
    w, start = w[near_hit], start[near_hit]
    _, first = np.unique(w, return_index=True)
    later = np.ones(len(w), bool)
    later[first] = False
    ids = doc_ids.fill_null(NO_ID).to_numpy()[words.doc[start]]
    s = int(own["slice"].iloc[0])
    rows = [(b, s, w[i].tobytes(), ids[i].tobytes(), start[i].astype(np.uint32).tobytes())
            for b, part in _by_bucket(_bucket(w[first], n), n) for i in [first[part]]]
    if later.any():
        rows.append((s % n, s, b"", b"", start[later].astype(np.uint32).tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "slice", "hashes", "docs", "places"])


def later_windows(pdf: pd.DataFrame) -> pd.DataFrame:
    """Of equal windows from different slices all but the one in the smallest document."""
    known = pdf["hashes"].str.len() == 0
    out = [pdf.loc[known, ["slice", "places"]]]
    pdf = pdf[~known]
    if len(pdf):
        h, doc = (np.concatenate([np.frombuffer(x, t) for x in pdf[c]]) for c, t in (("hashes", np.uint64), ("docs", np.int64)))
        place = np.concatenate([np.frombuffer(x, np.uint32) for x in pdf["places"]])
        size = pdf["places"].str.len().to_numpy() // 4
        # Rows that repeat an id may lie in several slices: there the first slice counts as earlier.
        order = np.lexsort((place, np.repeat(pdf["slice"].to_numpy(), size), doc, h))
        later = np.zeros(len(h), bool)
        later[order[1:]] = h[order[1:]] == h[order[:-1]]
        ends = np.cumsum(size)
        rows = [(s, place[a:b][later[a:b]].tobytes()) for s, a, b in zip(pdf["slice"], np.append(0, ends[:-1]), ends, strict=True)
                if later[a:b].any()]
        out.append(pd.DataFrame(rows, columns=["slice", "places"]))
    return pd.concat(out)


def cut(own: pd.DataFrame, removed: pd.DataFrame, window: int) -> pd.DataFrame:
    """Texts without the words of removed windows."""
    doc_ids, words = _unpacked(own["texts"].iloc[0])
    n = len(words.hash)
    step = np.zeros(n + window + 1, np.int64)
    start = np.concatenate([np.zeros(0, np.uint32), *[np.frombuffer(x, np.uint32) for x in removed["places"]]]).astype(np.int64)
    np.add.at(step, start, 1)
    np.add.at(step, start + window, -1)
    keep = np.cumsum(step)[:n] == 0
    # Every word is followed by white space: keep its bytes and one space.
    edge = np.zeros(len(words.data) + 2, np.int64)
    edge[words.start[keep]] = 1
    edge[words.end[keep] + 1] -= 1
    shown = np.cumsum(edge)[:len(words.data)] > 0
    data = np.frombuffer(words.data, np.uint8).copy()
    data[words.end] = 32
    text = data[shown].tobytes()
    size = np.concatenate([[0], np.cumsum((words.end - words.start + 1) * keep)])[words.first]
    kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
    return pd.DataFrame({"doc_id": pd.arrays.IntegerArray(doc_ids.fill_null(NO_ID).to_numpy().copy(), doc_ids.is_null().to_numpy(zero_copy_only=False)), "n_words": words.counts, "n_removed": words.counts - np.diff(kept),
                         "kept_text": [text[a:max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(size[:-1].tolist(), size[1:].tolist(), strict=True)]})


def remove_repeats(docs: DataFrame, window: int = WINDOW, slice_bytes: int = SLICE_BYTES,
                   bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """Remove every word that a repeated window covers, except where that window comes first.

    A window is ``window`` words (an even number) of one text, and comes first in the
    smallest ``doc_id`` and there at the earliest place. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words left with single
    spaces. A null text has no words; a null id comes last; of repeated rows the
    first keeps its words. Other columns are ignored.
    """
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    n = 1 + size // (6 * bucket_words)
    slices = staged(_packed(docs, slice_bytes))
    by_slice = slices.groupBy("slice")

    def send(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            for number, texts in zip(pdf["slice"].tolist(), pdf["texts"], strict=True):
                yield probes(number, texts, window // 2, n)

    sent = slices.mapInPandas(send, "bucket int, slice long, hashes binary")
    found = staged(sent.groupBy("bucket").applyInPandas(lambda pdf: hits(pdf), "bucket int, slice long, hashes binary"))
    release(docs.sparkSession)
    around = by_slice.cogroup(found.groupBy("slice")).applyInPandas(
        lambda own, f: candidates(own, f, window, n), "bucket int, slice long, hashes binary, docs binary, places binary")
    removed = staged(around.groupBy("bucket").applyInPandas(lambda pdf: later_windows(pdf), "slice long, places binary"))
    release(docs.sparkSession)
    return by_slice.cogroup(removed.groupBy("slice")).applyInPandas(
        lambda own, r: cut(own, r, window), "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every row of ``documents`` once repeated passages are removed."""
    return remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
