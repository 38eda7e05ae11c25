"""Align the tokens of two vocabularies over the same texts, and count which ids go together.

Both token lists of a text spell the same bytes, so every token has an end: the
bytes up to and including it. Ends that both lists share cut a text into the
smallest groups that start and stop together; a full join on the ends also lists
every pair of overlapping tokens once, since each piece of text between two
neighbouring ends lies in one token of either list.

Texts are handled a few megabytes at a time as Arrow arrays: token lists are
flattened beside their parent indices, ends are cumulative sums that restart with
each text, Acero joins them, and each slice sends its own count of id pairs, which
Spark adds up. Only id pairs that the corpus holds often are broadcast: of all
links at most ``FREQUENT`` pairs can each hold one part in ``FREQUENT``. The other
pairs are joined through a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import small_batches, staged, table
from .words import arrow_slices

#: Bytes of text aligned at once.
SLICE_BYTES = 1_500_000
#: At most this many id pairs are broadcast.
FREQUENT = 1 << 18
#: Ids of the second vocabulary stay below this, so that a pair fits 31 bits beside a 16-bit id.
SECOND_IDS = 1 << 15
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The library's pattern fails on white space of very many characters; runs from this length on are cut out before.
LONG = 1000
LONG_SPACE = regex.compile(rf"(\p{{White_Space}}{{{LONG},}}(?!\P{{White_Space}}))")
#: Words whose ids a task remembers; it starts afresh beyond that, which costs time only.
CACHE_WORDS = 400_000

GROUPS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, links array<int>"


class Vocabularies:
    """The two tokenizers of a Python process, the bytes of each of their tokens, and the ids of words seen so far.

    Neither vocabulary merges text before a space with the space after it, so a text
    with single spaces has the ids of its words, and each new word is encoded once.
    """

    def __init__(self, ranks_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken
        with open(ranks_path, "rb") as f:
            self.ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
        self.first = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self.first_bytes = pa.array(sorted(self.ranks, key=self.ranks.get), pa.binary())
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.second_bytes = pa.array([self._piece(i) for i in range(self.second.get_piece_size())], pa.binary())
        self._forget()

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pools = [(np.zeros(0, np.int32), np.zeros(0, np.int64))] * 2

    @cached_property
    def _one_piece(self):
        import tiktoken
        return tiktoken.Encoding("one_piece", pat_str=r"(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})

    def _first_ids(self, text: str) -> list[int]:
        if len(text) < LONG or not LONG_SPACE.search(text):
            return self.first.encode_ordinary(text)
        # All of a run but its last character is one piece, also when the text is cut around it.
        parts = LONG_SPACE.split(text)
        return [i for k, p in enumerate(parts) if p for i in (self._one_piece if k % 2 else self.first).encode_ordinary(p)]

    def ids(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of a space and each text, and of each text, to which the second tokenizer adds the space itself."""
        if len(self.known) > CACHE_WORDS or len(self.pools[0][0]) > 8 * CACHE_WORDS:
            self._forget()
        parts = [t.split(" ") if "  " not in t and t[:1] != " " and t[-1:] != " " else [t] for t in texts]
        new = list(dict.fromkeys(w for p in parts for w in p if w not in self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        lists = [self._first_ids(" " + w) for w in new], self.second.encode(new, num_threads=1)
        self.pools = [(np.concatenate([values, np.array([*chain.from_iterable(more)], np.int32)]), np.concatenate([size, np.array([*map(len, more)], np.int64)]))
                      for (values, size), more in zip(self.pools, lists, strict=True)]
        word = np.array([*map(self.known.__getitem__, chain.from_iterable(parts))], np.int64)
        until = np.cumsum([0, *map(len, parts)])
        return _texts(word, until, *self.pools[0]), _texts(word, until, *self.pools[1])


def _texts(word: np.ndarray, until: np.ndarray, values: np.ndarray, size: np.ndarray) -> pa.ListArray:
    """The ids of each text, put together from those of its words."""
    own = size[word]
    ends = np.concatenate([[0], np.cumsum(own)])
    place = np.arange(ends[-1]) + np.repeat((np.cumsum(size) - size)[word] - ends[:-1], own)
    return pa.ListArray.from_arrays(ends[until].astype(np.int32), pa.array(values[place]))


@lru_cache(maxsize=2)
def vocabularies(ranks_path: str, pieces_path: str) -> Vocabularies:
    return Vocabularies(ranks_path, pieces_path)


def _spell(ids: pa.ListArray, words: pa.Array) -> pa.Array:
    """The bytes that each token list stands for."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, words.take(ids.values)), b"")


def _ends(ids: pa.ListArray, words: pa.Array, name: str) -> pa.Table:
    """One row per token: its text and end as one key, and its id."""
    size = pc.cast(pc.binary_length(words), pa.int64()).take(ids.values)
    run = np.concatenate([[0], pc.cumulative_sum(size).to_numpy()])
    text = pc.cast(pc.list_parent_indices(ids), pa.int64()).to_numpy()
    # The sum restarts with each text; 32 bits hold the end within one text.
    end = run[1:] - run[ids.offsets.to_numpy()][text]
    return pa.table({"key": text << 32 | end, name: ids.values})


def _joined_ids(ids: pa.Array, last: np.ndarray) -> pa.Array:
    """Ids as text, joined by commas up to each place where ``last`` is set."""
    offsets = np.concatenate([[0], np.flatnonzero(last) + 1]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.cast(ids, pa.string())), ",")


def align_texts(texts: list[str | None], known: Vocabularies) -> pa.Table:
    """One row per text: token, group and link counts, the groups, and each pair of linked ids with its links."""
    used = [i for i, t in enumerate(texts) if t]
    first, second = known.ids([texts[i] for i in used])
    wanted = pa.array([b" " + texts[i].encode("utf-8", "surrogatepass") for i in used], pa.binary())
    same = pc.and_(pc.equal(_spell(first, known.first_bytes), wanted), pc.equal(_spell(second, known.second_bytes), wanted))
    first, second = _dense(first.filter(same)), _dense(second.filter(same))
    row = np.array(used, np.int64)[np.asarray(same, bool)]
    n = len(texts)
    out = {"n_a": np.zeros(n, np.int64), "n_b": np.zeros(n, np.int64), "n_groups": np.zeros(n, np.int64), "n_links": np.zeros(n, np.int64)}
    groups: list[str] = [""] * n
    sizes, pairs, links = np.zeros(n, np.int64), pa.array([], pa.int32()), pa.array([], pa.int32())
    if len(row):
        both = (_ends(first, known.first_bytes, "a")
                .join(_ends(second, known.second_bytes, "b"), "key", join_type="full outer", use_threads=False).sort_by("key"))
        text = row[both["key"].to_numpy() >> 32]
        in_a, in_b = both["a"].is_valid().to_numpy(), both["b"].is_valid().to_numpy()
        shared = in_a & in_b
        for name, where in (("n_a", in_a), ("n_b", in_b), ("n_groups", shared), ("n_links", in_a | in_b)):
            out[name] = np.bincount(text[where], minlength=n)
        sides = pc.binary_join_element_wise(_joined_ids(first.values, shared[in_a]), _joined_ids(second.values, shared[in_b]), "|")
        whole = pc.binary_join(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(out["n_groups"])]).astype(np.int32), sides), ";")
        groups = pc.fill_null(whole, "")
        # Between two ends the text belongs to the tokens that end next.
        a = pc.fill_null_backward(both["a"]).to_numpy().astype(np.int64)
        b = pc.fill_null_backward(both["b"]).to_numpy()
        found = (pa.table({"key": text << 32 | a * SECOND_IDS + b}).group_by("key", use_threads=False)
                 .aggregate([([], "count_all")]).sort_by("key"))
        key = found["key"].to_numpy()
        sizes = np.bincount(key >> 32, minlength=n)
        pairs, links = pa.array((key & 0xFFFFFFFF).astype(np.int32)), found["count_all"].combine_chunks().cast(pa.int32())
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.table({**out, "groups": groups, "pairs": pa.ListArray.from_arrays(offsets, pairs), "links": pa.ListArray.from_arrays(offsets, links)})


def _dense(ids: pa.ListArray) -> pa.ListArray:
    """The same lists with offsets from 0 and no values outside them."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))]).astype(np.int32), ids.flatten())


def token_groups(docs: DataFrame, ranks_path: str, pieces_path: str) -> DataFrame:
    """Align every text; returns ``doc_id`` and the columns of ``GROUPS``.

    ``groups`` holds the ids of both vocabularies group by group, as in
    ``a1,a2|b1;a3|b2,b3``; ``pairs`` the distinct linked ids (first id times
    ``SECOND_IDS`` plus second id) and ``links`` how often each occurs in the text.
    Besides one row per text there is one row per slice with a null ``n_a``: its
    ``pairs`` and ``links`` are those of the whole slice.

    Null and empty texts, and texts that one vocabulary can't spell byte for byte,
    have no tokens. Strings of control tokens are plain text. Repeated rows and
    null ids are kept as they are; other columns are ignored. A very long text is
    aligned whole, in a slice of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(ranks_path, pieces_path)
        for part in arrow_slices(batches, "text", SLICE_BYTES):
            rows = align_texts(part["text"].to_pylist(), known)
            total = (pa.table({"pair": rows["pairs"].combine_chunks().flatten(), "n": rows["links"].combine_chunks().flatten()})
                     .group_by("pair", use_threads=False).aggregate([("n", "sum")]))
            whole = pa.table({name: pa.nulls(1, kind) for name, kind in zip(rows.column_names, rows.schema.types, strict=True)}
                             | {"pairs": _one_list(total["pair"]), "links": _one_list(total["n_sum"])})
            ids = pa.chunked_array([part["doc_id"].combine_chunks(), pa.nulls(1, pa.int64())])
            yield from pa.concat_tables([rows, whole]).add_column(0, "doc_id", ids).combine_chunks().to_batches()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id long, {GROUPS}")


def _one_list(values: pa.ChunkedArray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values.combine_chunks().cast(pa.int32()))


def pair_counts(groups: DataFrame) -> DataFrame:
    """How many links of the whole corpus hold each ``pair``, and whether that is the most for its second id."""
    parts = groups.filter("n_a IS NULL").select(F.inline(F.arrays_zip("pairs", "links")))
    counts = staged(parts.groupBy(F.col("pairs").alias("pair")).agg(F.sum("links").alias("count")))
    second = F.col("pair") % SECOND_IDS
    # One row per id of the second vocabulary.
    most = counts.groupBy(second.alias("second")).agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(most), second == F.col("second")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def link_strength(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Per ``row``: ``n_best``, its links between ids that belong together most, and ``count_sum``, the sum of all their counts."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * FREQUENT >= total
    frequent = F.broadcast(counts.filter(often))
    links = groups.filter("n_a IS NOT NULL").select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("links"))).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum")]
    near = links.join(frequent, "pair").groupBy("row").agg(*sums)
    rare = links.join(frequent.select("pair"), "pair", "left_anti").join(counts.filter(~often), "pair").groupBy("row").agg(*sums)
    return near.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of every row of ``documents``, with the corpus-wide strength of its links."""
    small_batches(spark)
    folder = os.environ["TOKENIZER_DIR"]
    groups = token_groups(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                          os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = staged(groups.withColumn("groups", digest).withColumn("row", F.monotonically_increasing_id()))
    strength = link_strength(rows, pair_counts(rows))
    none = F.lit(0).cast("long")
    return rows.filter("n_a IS NOT NULL").join(strength, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), F.col("groups").alias("groups_sha256"))
