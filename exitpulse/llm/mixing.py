"""Mix sources to target weights with highest-quotient apportionment.

Text is counted in blocks of equal numbers of words. Sainte-Lague
apportionment (seats go to the highest quotients weight / (2 * seats + 1))
turns every source's target into a whole number of blocks, and then spreads a
source's blocks over its shards in proportion to the shards' sizes. Inside a
shard the documents stand in a seeded order; the quota takes whole rounds of
the shard first and then a run of blocks from a seeded starting block.

Only per-source and per-shard totals meet in one task. Documents are ranked
inside shards of bounded size, so a source that holds most rows is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import WORD, staged, table, word_count

BLOCK_WORDS = 64
#: Documents per shard, on average.
SHARD_ROWS = 2_000


def apportion(parts: DataFrame, by: list[str], seats: str, weight: str, order: str) -> DataFrame:
    """Add ``quota``: the ``seats`` of each group ``by`` dealt out by ``weight``.

    Exactly the result of giving seat after seat to the highest quotient, ties
    to the smaller ``order``. A lower divisor settles all but a few seats at
    once (never one too many), a higher one bounds how far a part can still
    rise, so about two quotients per part are ranked however many seats there are.
    """
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    w, s = F.col(weight).cast("double"), F.col(seats)
    seats_at = lambda n: F.floor(w * F.greatest(n, F.lit(0.0)) / F.col("__all") + 0.5)
    p = (parts.withColumn("__all", F.sum(w).over(group)).withColumn("__n", F.count(F.lit(1)).over(group))
         .withColumn("__low", F.when(F.col("__all") > 0, seats_at(s - F.col("__n") / 2 - 1)).otherwise(0).cast("long"))
         .withColumn("__high", F.when(F.col("__all") > 0, seats_at(s + F.col("__n") / 2 + 1)).otherwise(0).cast("long"))
         .withColumn("__left", s - F.sum("__low").over(group)))
    rising = (p.filter("__high > __low")
              .withColumn("__seat", F.explode(F.sequence("__low", F.col("__high") - 1)))
              .withColumn("__rank", F.row_number().over(
                  group.orderBy((w / (2 * F.col("__seat") + 1)).desc(), order, "__seat")))
              .filter("__rank <= __left"))
    won = rising.groupBy(*by, order).agg(F.count(F.lit(1)).alias("__won"))
    return (p.join(won, [*by, order], "left")
            .select(*parts.columns, (F.col("__low") + F.coalesce("__won", F.lit(0))).alias("quota")))


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` words to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn. A target
    stops at ``most`` times its source's size and the excess is shared again by
    weight: with the sources in order of size / weight, those that stop are a
    prefix, found with running sums.
    """
    one = Window.partitionBy(F.lit(0))
    by_name = one.orderBy(F.col("source").asc_nulls_last())
    fill = one.orderBy("__fill", "no")
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = F.col("source_size") * F.lit(float(most))
    t = (totals.withColumn("no", F.row_number().over(by_name))
         .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                            ((F.col("no") - 1) % len(weights) + 1).cast("int")))
         .withColumn("__fill", cap / F.col("weight"))
         .withColumn("__level", (F.sum("source_size").over(one) * F.lit(float(share))
                                 - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                     / F.sum("weight").over(onward))
         .withColumn("__open", F.col("__fill") > F.col("__level")))
    # The level of the first source that does not stop holds for all after it; all may stop.
    t = t.withColumn("__common", F.min(F.when(F.col("__open"), F.struct("__fill", "no", "__level"))).over(one))
    return t.withColumn("target", F.when(F.col("__common").isNotNull() & (F.struct("__fill", "no") >= F.struct("__common.__fill", "__common.no")),
                                         F.col("weight") * F.col("__common.__level")).otherwise(cap)) \
            .select("source", "source_size", "no", "weight", "target")


def _seeded(seed: int, *cols: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), *cols)


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.0, most: int = 3,
        block: int = BLOCK_WORDS, seed: int = 17, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """How many words of each document (``doc_id``, ``text``, ``source``) the mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of its source)
    and ``taken`` (repeats counted). The mix holds ``share`` times all words; no
    document counts more than ``most`` times. A null text has size 0 and is
    never taken; a null source is a source of its own; repeated rows are
    separate documents; an empty table gives an empty result. Other columns are ignored.
    """
    # Repeated rows have equal hashes, so their order inside a shard doesn't matter.
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    n_shards = F.ceil(F.col("rows") / shard_rows)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = (source_targets(totals, weights, share, most)
               .join(totals.select(F.col("source").alias("__s"), n_shards.alias("shards")),
                     F.col("source").eqNullSafe(F.col("__s"))).drop("__s")
               .withColumn("__one", F.lit(0)))
    blocks = targets.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy("__one")) / block).cast("long"))
    sources = staged(apportion(blocks, ["__one"], "blocks", "target", "no")
                     .select("source", "source_size", "target", "no", "shards", F.col("quota").alias("source_blocks")))
    placed = (sized.join(sources.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")))
              .withColumn("shard", F.pmod(_seeded(seed, "doc_id", "size"), F.col("shards")))
              .select("doc_id", "size", "source_size", "target", "no", "shard", "source_blocks"))
    shards = placed.groupBy("no", "source_blocks", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = (apportion(shards, ["no"], "source_blocks", "shard_size", "shard")
              .select(F.col("no").alias("__no"), F.col("shard").alias("__shard"), "shard_size",
                      F.least(F.col("quota") * block, F.col("shard_size") * most).alias("words")))
    inside = Window.partitionBy("no", "shard").orderBy(_seeded(seed + 1, "doc_id"), "doc_id", "size") \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rounds = F.floor(F.col("words") / F.col("shard_size"))
    part = F.col("words") % F.col("shard_size")
    first = F.pmod(_seeded(seed + 2, "no", "shard"), F.greatest(F.floor(F.col("shard_size") / block), F.lit(1))) * block
    # The run [first, first + part) may pass the shard's end and go on at its start.
    overlap = lambda lo, hi: F.greatest(F.least(F.col("__end"), hi) - F.greatest(F.col("__end") - F.col("size"), lo), F.lit(0))
    taken = (rounds * F.col("size") + overlap(first, first + part)
             + overlap(first - F.col("shard_size"), first + part - F.col("shard_size")))
    return (placed.withColumn("__end", F.sum("size").over(inside))
            .join(quotas, (F.col("no") == F.col("__no")) & (F.col("shard") == F.col("__shard")))
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the standard mix takes of every row of ``documents``."""
    return mix(table(spark, root, "documents"))


def resample(docs: DataFrame, **params) -> DataFrame:
    """The mix as documents: each row of ``docs`` as often as the mix takes it.

    A part of a text counts as the whole with the probability of its share,
    drawn from a hash of id and source, so reruns agree. Rows without an id are
    told apart by their texts; rows of one source that share an id are repeated
    alike. Keeps the columns of ``docs``.
    """
    key = F.xxhash64("doc_id", F.col("source").isNull(), "source", F.when(F.col("doc_id").isNull(), F.col("text")))
    taken = (mix(docs.select(key.alias("doc_id"), "text", "source"), **params).filter("size > 0")
             .groupBy(F.col("doc_id").alias("__id")).agg((F.sum("taken") / F.sum("size")).alias("__times")))
    times = F.col("__times")
    draw = F.pmod(_seeded(23, "__id"), F.lit(1_000_000)) / 1e6
    copies = (F.floor(times) + (draw < times - F.floor(times)).cast("int")).cast("int")
    return (docs.filter(F.col("text").rlike(WORD)).withColumn("__key", key)
            .join(taken, F.col("__key") == F.col("__id"))
            .withColumn("__copies", copies).filter("__copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*[docs[c] for c in docs.columns]))
