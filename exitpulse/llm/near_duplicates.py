"""Groups of near-duplicate documents: an exact n-gram Jaccard join by vertical partitioning.

All n-grams stand in one global order, rare ones first. Cutting that order into
fragments cuts every document's n-gram set into parts; the overlap of a pair is
counted in each fragment by itself and the counts are summed.

Only pairs that can be similar are counted: they must share an n-gram among the
first few of both sets (the share that may differ), far enough to the front.
Equal sets count as one. Where many sets share such an n-gram, each is first
compared with the set that has the fewest rarer ones, which joins the bulk of a
group of copies at once; after that only sets of different groups meet. No
link between different texts is lost, and no group is written out as pairs.

Two exact bounds spare most counting. Every n-gram flips one bit of its set's
sketch, so two sets differ in at least as many n-grams as their sketches in bits;
and a pair whose first fragment already misses too many is dropped there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import components
from .staging import flagged_id, release, small_batches, staged, table
from .words import mix, slices, split_words, stream, windows, with_nulls

#: Frequent n-grams that the global order puts last; their number is the size of the broadcast.
FREQUENT = 1 << 18
FRAGMENTS = 8
#: 64-bit numbers in a parity sketch.
SKETCH = 16


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each text, sorted by text and hash; a shorter text is one n-gram."""
    w = split_words(texts, fold_case=True)
    h, at = windows(w, words)
    doc = w.doc[at]
    short = np.flatnonzero((w.counts > 0) & (w.counts < words))
    for i in short.tolist():
        own = w.hash[w.first[i]:w.first[i + 1]]
        h = np.append(h, mix(np.array([(own * stream(5, len(own))).sum() + np.uint64(len(own))])))
    doc = np.concatenate([doc, short])
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], h[new]


def set_ids(doc: np.ndarray, h: np.ndarray, docs: int) -> np.ndarray:
    """One id for each text's n-gram set (as from ``shingle_sets``); 0 for an empty one."""
    n = np.bincount(doc, minlength=docs)
    ids = np.zeros(docs, np.uint64)
    if len(h):
        some = n > 0
        ids[some] = mix(np.add.reduceat(mix(h + np.uint64(7)), (np.cumsum(n) - n)[some]) ^ n[some].astype(np.uint64))
    return ids.view(np.int64)


def frequent_shingles(docs: DataFrame, words: int, most: int = FREQUENT) -> pd.DataFrame:
    """The ``most`` most frequent n-grams (``h``, ``n``), counted where a slice of the table repeats them.

    They only shape the global order: any order gives the same result, this one makes fewer candidates.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in slices(batches):
            _, h = shingle_sets(pdf["text"].tolist(), words)
            h, n = np.unique(h, return_counts=True)
            yield pd.DataFrame({"h": h[n > 1].view(np.int64), "n": n[n > 1]})

    return (docs.select("text").mapInPandas(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "h").limit(most).toPandas())


def _signatures(docs: DataFrame, words: int, percent: int, frequent: pd.DataFrame) -> DataFrame:
    """Per document the id of its n-gram set, the set's size and its first n-grams in the global order."""
    frequent = frequent.assign(h=frequent["h"].to_numpy(np.int64).view(np.uint64)).sort_values("h")
    shared = docs.sparkSession.sparkContext.broadcast((frequent["h"].to_numpy(np.uint64), frequent["n"].to_numpy(np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, count = shared.value
        seen: set[int] = set()
        for pdf in slices(batches):
            doc, h = shingle_sets(pdf["text"].tolist(), words)
            n = np.bincount(doc, minlength=len(pdf))
            first = np.concatenate([[0], np.cumsum(n)])
            ids = set_ids(doc, h, len(pdf))
            none = np.zeros(0, np.int64)
            if len(h):
                at = np.minimum(np.searchsorted(known, h), max(len(known) - 1, 0))
                often = np.where(known[at] == h, count[at], 0) if len(known) else np.zeros(len(h), np.int64)
                front_first = h[np.lexsort((h, often, doc))].view(np.int64)
            bits = np.bincount(doc * 64 * SKETCH + (h >> np.uint64(40)).astype(np.int64) % (64 * SKETCH), minlength=len(pdf) * 64 * SKETCH)
            sketch = np.packbits((bits & 1).astype(np.uint8).reshape(len(pdf), -1), axis=1).view(np.int64)
            # A partner shares at least percent / 100 of this set, so one of the others' complement plus one.
            front = n - (percent * n + 99) // 100 + 1
            keys = []
            for i, (s, a, f, m) in enumerate(zip(ids.tolist(), first[:-1].tolist(), front.tolist(), n.tolist(), strict=True)):
                # Rows with one set need its n-grams once per task.
                keys.append(front_first[a:a + f] if m and s not in seen else none)
                seen.add(s)
            yield pd.DataFrame({"doc_id": with_nulls(pdf["doc_id"], pdf["no_id"]), "set_id": pd.array(ids, "Int64"),
                                "n": n, "front": keys, "sketch": list(sketch)}).assign(set_id=lambda d: d["set_id"].where(d["n"] > 0))

    return docs.select(*flagged_id(), "text").mapInPandas(
        run, "doc_id long, set_id long, n long, front array<long>, sketch array<long>")


def _possible(a: str, b: str, percent: int) -> Column:
    """Can the sets of two postings of one n-gram, their first common one, be similar enough?"""
    n, m, i, j = (F.col(c) for c in (f"{a}n", f"{b}n", f"{a}pos", f"{b}pos"))
    most = F.least(n - i, m - j)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (most * 100 >= (n + m - most) * percent)


def _enough(common: Column, n: Column, m: Column, percent: int) -> Column:
    return common * 100 >= (n + m - common) * percent


def count_overlaps(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``n_a``, ``b``, ``n_b``: set ids and sizes) that are similar enough.

    ``fragments`` holds each set in parts: ``set_id``, ``fragment`` and
    ``grams``. Overlaps are counted part by part and summed; a pair that can't
    reach the similarity after fragment 0 goes no further. A part may be there
    more than once and counts once.
    """
    n, m = F.col("n_a"), F.col("n_b")

    def partial(pairs: DataFrame, parts: DataFrame) -> DataFrame:
        left = parts.select(F.col("set_id").alias("a"), "fragment", F.col("grams").alias("grams_a"))
        right = parts.select(F.col("set_id").alias("b"), "fragment", F.col("grams").alias("grams_b"))
        both = pairs.join(left, "a").join(right, ["b", "fragment"])
        return both.select(*pairs.columns, "fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"),
                           F.size("grams_a").alias("part_a"), F.size("grams_b").alias("part_b"))

    begun = partial(pairs, fragments.filter("fragment = 0"))
    most = F.col("common") + F.least(n - F.col("part_a"), m - F.col("part_b"))
    left = staged(begun.filter(_enough(most, n, m, percent)).select(*pairs.columns, F.col("common").alias("before")).distinct())
    once = [F.coalesce(F.max(F.when(F.col("fragment") == i, F.col("common"))), F.lit(0)) for i in range(1, FRAGMENTS)]
    rest = partial(left, fragments.filter("fragment > 0")).groupBy("a", "b").agg(sum(once, F.lit(0)).alias("after"))
    return (left.join(rest, ["a", "b"], "left")
            .filter(_enough(F.col("before") + F.coalesce("after", F.lit(0)), n, m, percent)).select("a", "b"))


def _maybe_similar(pairs: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sketches differ in more bits than similar sets may in n-grams."""
    sketches = rows.filter(F.size("front") > 0).select("set_id", "sketch").dropDuplicates(["set_id"])
    both = (pairs.join(sketches.select(F.col("set_id").alias("a"), F.col("sketch").alias("x")), "a")
            .join(sketches.select(F.col("set_id").alias("b"), F.col("sketch").alias("y")), "b"))
    differ = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda a, x: a + x)
    # Of n + m n-grams in all, the common ones count twice.
    return both.filter(_enough(F.floor((F.col("n_a") + F.col("n_b") - differ) / 2), F.col("n_a"), F.col("n_b"), percent)).select(*pairs.columns)


def _fragments(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The n-gram sets in ``wanted`` (doc_id, set_id), cut along the order of their hashes.

    Where rows repeat an id, only texts that have the wanted set count, once per task.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for pdf in slices(batches):
            doc, h = shingle_sets(pdf["text"].tolist(), words)
            fresh = []
            for wanted_id, own_id in zip(pdf["set_id"].tolist(), set_ids(doc, h, len(pdf)).tolist(), strict=True):
                fresh.append(wanted_id == own_id and own_id not in seen)
                if fresh[-1]:
                    seen.add(own_id)
            part = doc * FRAGMENTS + (h >> np.uint64(64 - FRAGMENTS.bit_length() + 1)).astype(np.int64)
            edge = np.searchsorted(part, np.arange(len(pdf) * FRAGMENTS + 1)).tolist()
            h = h.view(np.int64)
            yield pd.DataFrame({"set_id": np.repeat(pdf["set_id"].to_numpy(), FRAGMENTS), "fragment": np.tile(np.arange(FRAGMENTS), len(pdf)),
                                "grams": [h[a:b] for a, b in zip(edge, edge[1:], strict=False)]})[np.repeat(np.array(fresh, bool), FRAGMENTS)]

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, "doc_id")
            .select("set_id", "text").mapInPandas(run, "set_id long, fragment int, grams array<long>"))


def _similar(docs: DataFrame, holders: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` that are links; n-grams are read again only for documents that occur in a pair."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = holders.join(used, "set_id", "left_semi").select("doc_id", "set_id")
    fragments = staged(_fragments(docs, wanted, words))
    release(docs.sparkSession)
    links = staged(count_overlaps(pairs, fragments, percent))
    release(docs.sparkSession)
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id that links lead to. ASCII case is
    ignored. A text with fewer words is one n-gram; without words it links with
    nothing. Ids should be unique: rows that repeat an id are grouped by what the
    smallest of their sets links to. Other columns are ignored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = staged(_signatures(docs, words, percent, frequent_shingles(docs, words)))
    release(spark)
    postings = (rows.filter(F.size("front") > 0)
                .select("set_id", "n", F.posexplode("front").alias("pos", "gram")))
    same = Window.partitionBy("gram")
    shared = staged(postings.withColumn("lead", F.min(F.struct("pos", "set_id", "n")).over(same))
                    .withColumn("other", F.max("set_id").over(same)).withColumn("least", F.min("set_id").over(same))
                    .filter("other != least").select("gram", "set_id", "n", "pos", F.col("lead.set_id").alias("lead_id"),
                                                     F.col("lead.n").alias("lead_n"), F.col("lead.pos").alias("lead_pos")).distinct())
    release(spark)

    def pair(x: str, n: str, y: str, m: str) -> list[Column]:
        one, two = (F.struct(F.col(i).alias("id"), F.col(k).alias("n")) for i, k in ((x, n), (y, m)))
        low, high = F.least(one, two), F.greatest(one, two)
        return [low["id"].alias("a"), low["n"].alias("n_a"), high["id"].alias("b"), high["n"].alias("n_b")]

    first = staged(shared.filter("set_id != lead_id").filter(_possible("", "lead_", percent))
                   .select(*pair("set_id", "n", "lead_id", "lead_n")).distinct())
    holders = rows.filter("set_id is not null").groupBy("set_id", "n").agg(F.min("doc_id").alias("doc_id"))
    links = _similar(docs, holders, staged(_maybe_similar(first, rows, percent)), words, percent)
    groups = components(links)
    # What is left: sets outside the group of the n-gram's lead, against all sets of other groups.
    grouped = shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    leads = groups.select(F.col("node").alias("lead_id"), F.col("component").alias("lead_group"))
    grouped = staged(grouped.join(leads, "lead_id", "left")
                     .select("gram", "set_id", "n", "pos", F.coalesce("component", "set_id").alias("grp"),
                             F.coalesce("lead_group", "lead_id").alias("lead_grp")))
    outside = grouped.filter("grp != lead_grp").select("gram", *[F.col(c).alias(f"o_{c}") for c in ("set_id", "n", "pos", "grp")])
    second = staged(outside.join(grouped, "gram")
              .filter((F.col("o_grp") != F.col("grp")) & _possible("o_", "", percent))
              .select(*pair("o_set_id", "o_n", "set_id", "n")).distinct().join(first, ["a", "b"], "left_anti"))
    second = staged(_maybe_similar(second, rows, percent))
    if not second.isEmpty():
        links = links.unionByName(_similar(docs, holders, second, words, percent))
        groups = components(links)
    smallest = (holders.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("grp")))
    named = smallest.groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    by_set = staged(smallest.join(named, "grp").select("set_id", "component_id"))
    return rows.join(by_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents`` at 85 % of four-word n-grams."""
    return near_duplicates(table(spark, root, "documents").select("doc_id", "text"), words=4, percent=85)
