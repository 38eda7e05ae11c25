"""Ranked search for many items at once, over tries of shared document vectors.

A document matters only by the terms that some item holds. So each text becomes a
short vector of such terms, ordered by how many documents hold them, rarest first.
Vectors that begin alike share a path of a trie; a node keeps the highest term count
and the smallest length norm below it. An item then walks the trie depth first: what
the path has scored, plus the most that the item's more frequent terms could still
add, bounds everything below a node, and branches that can't reach the item's ten
best so far are left out. Rarest first makes the bound tight near the root, since the
terms that weigh most come first.

A task builds one trie after another from slices of bounded size and keeps the best
documents of each item between them; Spark merges the best of all tasks. Items are
taken in blocks whose terms fit a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import small_batches, staged, table
from .words import arrow_slices, split_words

#: Bytes of item text in a block, and vector entries in a trie.
BLOCK_BYTES = 8_000_000
TRIE_ENTRIES = 1_000_000
#: Nodes looked at in one step of a walk.
STEP = 512
NO_ID = np.iinfo(np.int64).max
#: Bytes of a term: ASCII letters and digits, and all characters beyond ASCII.
TERM_BYTES = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Every document's length in terms, and its counts of ``terms`` (sorted hashes; positions stand for them)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in arrow_slices(batches):
            words = split_words(part["text"].to_pylist(), fold_case=True, inside=TERM_BYTES)
            at = np.minimum(np.searchsorted(terms, words.hash), max(len(terms) - 1, 0))
            known = terms[at] == words.hash if len(terms) else np.zeros(len(words.hash), bool)
            key, count = np.unique(words.doc[known] * np.int64(len(terms) + 1) + at[known], return_counts=True)
            doc, term = np.divmod(key, len(terms) + 1)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=part.num_rows))]).astype(np.int32)
            yield from pa.table({"doc_id": part["doc_id"], "n": words.counts,
                                 "terms": pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                                 "counts": pa.ListArray.from_arrays(offsets, pa.array(count.astype(np.int32)))}).combine_chunks().to_batches()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


class Trie:
    """Distinct document vectors in order, and the paths that they share.

    ``level[d]`` holds the nodes whose paths are ``d + 1`` terms long: the vectors
    below each (``low`` up to ``high``), its term, what the term gives at most
    (``gain``), and its children (``child`` up to the next node's). A path that only
    one vector has left ends in a leaf.
    """

    def __init__(self, ids: np.ndarray, norm: np.ndarray, start: np.ndarray, term: np.ndarray, count: np.ndarray, best: int, terms: int):
        """``start`` bounds each document's entries; entries are in the order of the trie, terms numbered by rarity."""
        size = np.diff(start)
        order = sorted(range(len(ids)), key=lambda i: (term[start[i]:start[i + 1]].tobytes(), count[start[i]:start[i + 1]].tobytes(), norm[i], ids[i]))
        order = np.array(order, np.int64)
        place = _ranges(start[:-1][order], start[1:][order])
        self.ids, self.norm, self.size = ids[order], norm[order], size[order]
        self.term, self.count = term[place], count[place]
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        self._join_copies(best)
        self.value = gain(self.count, np.repeat(self.norm, self.size))
        self.most = np.zeros(terms, np.int64)
        np.maximum.at(self.most, self.term, self.value)
        self._build()

    def _shared(self) -> np.ndarray:
        """How many first terms each vector shares with the one before it."""
        n = len(self.size)
        both = np.zeros(n, np.int64)
        both[1:] = np.minimum(self.size[1:], self.size[:-1])
        row = np.repeat(np.arange(n), both)
        step = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
        differ = self.term[self.start[row] + step] != self.term[self.start[row - 1] + step]
        first = both.copy()
        np.minimum.at(first, row[differ], step[differ])
        return first

    def _join_copies(self, best: int) -> None:
        """Of documents that score alike for every item keep those with the ``best`` smallest ids."""
        n = len(self.size)
        shared = self._shared()
        same = (shared == self.size) & (np.append(-1, self.size[:-1]) == self.size) & (np.append(-1, self.norm[:-1]) == self.norm)
        inner = np.flatnonzero(same)
        if len(inner):
            length = self.size[inner]
            row = np.repeat(inner, length)
            step = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            same[row[self.count[self.start[row] + step] != self.count[self.start[row - 1] + step]]] = False
        first = np.flatnonzero(~same)
        place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
        keep = place < best
        entry = np.repeat(keep, self.size)
        self.ids, self.norm, self.size, self.term, self.count = self.ids[keep], self.norm[keep], self.size[keep], self.term[entry], self.count[entry]
        self.start = np.concatenate([[0], np.cumsum(self.size)])

    def _build(self) -> None:
        shared, n = self._shared(), len(self.size)
        self.level: list[dict[str, np.ndarray]] = []
        low, high, depth = np.zeros(1, np.int64), np.full(1, n), 0
        while len(low):
            # Vectors below the nodes of the last level that go on, cut where the next term changes.
            row = _ranges(low, high)
            parent = np.repeat(np.arange(len(low)), high - low)
            longer = self.size[row] > depth
            row, parent = row[longer], parent[longer]
            if not len(row):
                break
            new = np.ones(len(row), bool)
            new[1:] = (shared[row[1:]] <= depth) | (parent[1:] != parent[:-1])
            first = np.flatnonzero(new)
            entry = self.start[row] + depth
            node = {"low": row[first], "high": row[np.append(first[1:], len(row)) - 1] + 1, "term": self.term[entry[first]],
                    "gain": gain(np.maximum.reduceat(self.count[entry], first), np.minimum.reduceat(self.norm[row], first))}
            edges = np.searchsorted(parent[first], np.arange(len(low) + 1))
            if self.level:
                self.level[-1]["child"][open_], self.level[-1]["until"][open_] = edges[:-1], edges[1:]
            node["child"], node["until"] = np.zeros((2, len(first)), np.int64)
            self.level.append(node)
            open_ = np.flatnonzero(node["high"] - node["low"] > 1)
            low, high, depth = node["low"][open_], node["high"][open_], depth + 1

    def scores(self, rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Exact scores of some vectors."""
        size = self.size[rows]
        ends = np.cumsum(size)
        entry = _ranges(self.start[rows], self.start[rows + 1])
        total = np.concatenate([[0], np.cumsum(weight[self.term[entry]] * self.value[entry])])
        return total[ends] - total[ends - size]

    def search(self, weight: np.ndarray, found: tuple[np.ndarray, np.ndarray], best: int) -> tuple[np.ndarray, np.ndarray]:
        """Improve ``found`` (scores and ids of an item's best so far) by the documents of this trie.

        ``weight`` holds the item's weight of every term, 0 for terms of other items.
        """
        if not self.level:
            return found
        # The most that the terms after each one can add.
        possible = weight * self.most[:len(weight)]
        rest = np.cumsum(possible[::-1])[::-1] - possible
        least = found[0][-1] if len(found[0]) == best else 1
        stack = [self._open(0, np.arange(len(self.level[0]["low"])), np.int64(0), weight, rest, least)]
        while stack:
            depth, node, path, bound = stack.pop()
            here = np.searchsorted(-bound[:STEP], -least, side="right")
            if not here:
                continue
            if len(node) > here == STEP:
                stack.append((depth, node[STEP:], path[STEP:], bound[STEP:]))
            at, node, path = self.level[depth], node[:here], path[:here]
            child, until = at["child"][node], at["until"][node]
            # Vectors that end here come before those that go on.
            low = at["low"][node]
            ended = at["high"][node]
            inner = until > child
            if inner.any():
                ended = np.where(inner, self.level[depth + 1]["low"][np.where(inner, child, 0)], ended)
                stack.append(self._open(depth + 1, _ranges(child, until), np.repeat(path, until - child), weight, rest, least))
            rows = _ranges(low, ended)
            if len(rows):
                score = self.scores(rows, weight)
                good = score >= least
                if good.any():
                    found = top(np.append(found[0], score[good]), np.append(found[1], self.ids[rows[good]]), best)
                    least = found[0][-1] if len(found[0]) == best else 1
        return found

    def _open(self, depth: int, node: np.ndarray, path: np.ndarray, weight: np.ndarray, rest: np.ndarray, least: int) -> tuple:
        """Nodes that can still matter, the most promising first, with what their paths score and their bounds."""
        at = self.level[depth]
        term = at["term"][node]
        path = path + weight[term] * at["gain"][node]
        bound = path + rest[term]
        order = np.flatnonzero(bound >= least)
        order = order[np.argsort(-bound[order], kind="stable")]
        return depth, node[order], path[order], bound[order]


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each ``low`` up to its ``high``, one range after the other."""
    size = high - low
    return np.arange(int(size.sum())) + np.repeat(low - (np.cumsum(size) - size), size)


def gain(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term gives at weight 1: more with each occurrence, less in long documents, below a million."""
    count = count.astype(np.int64)
    return 1_000_000_000 * count // (1000 * count + 8 * norm)


def top(score: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -score))[:best]
    return score[order], ids[order]


def _best_of_tasks(vectors: DataFrame, norm: tuple[int, int], rank: np.ndarray, items: list[tuple[np.ndarray, np.ndarray]], best: int) -> DataFrame:
    """Each task's best documents for every item: ``item`` (place in ``items``), ``doc_id``, ``score``.

    ``rank`` numbers the terms by rarity, ``items`` hold those numbers and their weights,
    ``norm`` the corpus's documents and terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
        weight = np.zeros(len(rank), np.int64)
        for ids, n, start, term, count in _slices(batches):
            # Entries of each document by rarity.
            doc = np.repeat(np.arange(len(ids)), np.diff(start))
            order = np.lexsort((rank[term], doc))
            trie = Trie(ids, 10 + 90 * n * norm[0] // norm[1], start, rank[term][order].astype(np.int32), count[order], best, len(rank))
            for i, (terms, weights) in enumerate(items):
                weight[terms] = weights
                found[i] = trie.search(weight, found[i], best)
                weight[terms] = 0
        ids = np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])
        yield from pa.table({"item": np.repeat(np.arange(len(items), dtype=np.int32), [len(f[0]) for f in found]),
                             "doc_id": pa.array(ids, mask=ids == NO_ID), "score": np.concatenate([np.zeros(0, np.int64), *(f[0] for f in found)])}).to_batches()

    return vectors.select("doc_id", "n", "terms", "counts").mapInArrow(run, "item int, doc_id long, score long")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Document vectors as arrays, about ``TRIE_ENTRIES`` entries at a time."""
    held: list[pa.RecordBatch] = []
    size = 0

    def whole() -> tuple[np.ndarray, ...]:
        part = pa.Table.from_batches(held).combine_chunks()
        terms, counts = part["terms"].combine_chunks(), part["counts"].combine_chunks()
        return (part["doc_id"].fill_null(NO_ID).to_numpy(), part["n"].to_numpy(), terms.offsets.to_numpy().astype(np.int64) - terms.offsets[0].as_py(),
                terms.flatten().to_numpy(), counts.flatten().to_numpy())

    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten())
        if size >= TRIE_ENTRIES:
            yield whole()
            held, size = [], 0
    if held:
        yield whole()


def search(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each item by the terms they share.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms
    are runs of letters and digits, and of all characters beyond ASCII; only A-Z are
    folded. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, the highest
    first and ties by ascending id.

    Rows with the same item id are one item with all their terms. Null texts have no
    terms; documents without a common term are no result; null document ids come last
    among ties, and repeated documents each count. Other columns are ignored. Long
    texts count in full.
    """
    spark = docs.sparkSession
    small_batches(spark)
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    texts = items.select("item_id", "text", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block"))
    parts = [_search_block(spark, docs, texts.filter(F.col("block") == b), best) for b in range(blocks)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _search_block(spark: SparkSession, docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """:func:`search` for items of bounded size in all, which may pass the driver."""
    rows = items.select("item_id", "text").collect()
    names = {i: at for at, i in enumerate(dict.fromkeys(r.item_id for r in rows))}
    words = split_words([r.text for r in rows], fold_case=True, inside=TERM_BYTES)
    terms = np.unique(words.hash)
    owner = np.array([names[r.item_id] for r in rows], np.int64)[words.doc]
    vectors = staged(term_vectors(docs, terms))
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(terms), np.int64)
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weight = np.array([math.floor(1000 * math.log((2 * total.docs + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    rank = np.empty(len(terms), np.int64)
    rank[np.lexsort((terms, held))] = np.arange(len(terms))
    at = np.searchsorted(terms, words.hash)
    pair = np.unique(owner * np.int64(len(terms) + 1) + at)
    owner, at = np.divmod(pair, len(terms) + 1)
    edge = np.searchsorted(owner, np.arange(len(names) + 1))
    wanted = [(rank[at[a:b]], weight[at[a:b]]) for a, b in zip(edge, edge[1:], strict=False)]
    of_tasks = _best_of_tasks(vectors, (total.docs, max(total.terms, 1)), rank, wanted, best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = of_tasks.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    named = spark.createDataFrame([(at, i) for i, at in names.items()], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return ranked.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents nearest to every item of ``benchmark``."""
    return search(table(spark, root, "documents"), table(spark, root, "benchmark"))
