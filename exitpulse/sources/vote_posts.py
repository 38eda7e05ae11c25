"""Vote updates posted from outside, turned into raw vote rows.

A post is accepted whole or rejected whole: every entry must name an exact
dictionary label and carry a count. Repeated post ids count once; within a
post, a label given twice keeps its later entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import floor_to_second
from ..operators.dictionary import labels
from ..schemas import RAW


def _dedupe_posts(posts: DataFrame) -> DataFrame:
    # Rows equal in post_id are copies: keep one per id (hash aggregate, partial on the map side).
    return posts.groupBy("post_id").agg(F.first("posted_at").alias("posted_at"),
                                        F.first("votes").alias("votes"))


def _entries(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", "posted_at",
                        F.posexplode_outer("votes").alias("pos", "v"))


def classify(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """One row per distinct post with ``reason`` (NULL when accepted)."""
    one = _dedupe_posts(posts)
    entries = _entries(one)
    known = labels(keywords).withColumnRenamed("country", "__label") \
        .withColumn("__known", F.lit(True))
    checked = entries.join(known, entries["v.country"] == known["__label"], "left")
    # An entry exists when its position does (an empty list yields one row
    # with no position); a NULL entry has neither a label nor a count.
    entry = F.col("pos").isNotNull()
    bad = checked.groupBy("post_id").agg(
        F.max(F.when(entry & F.col("__known").isNull(), 1).otherwise(0)).alias("__unknown"),
        F.max(F.when(entry & F.col("v.count").isNull(), 1).otherwise(0)).alias("__nullcount"))
    reason = (F.when(F.col("votes").isNull(), "no_votes")
              .when(F.col("__unknown") > 0, "unknown_label")
              .when(F.col("__nullcount") > 0, "missing_count"))
    return one.join(bad, "post_id", "left").withColumn("reason", reason) \
        .drop("__unknown", "__nullcount")


def vote_rows(classified: DataFrame) -> DataFrame:
    """Raw vote rows of accepted posts: one per distinct label, the later entry winning."""
    ok = classified.where(F.col("reason").isNull())
    e = _entries(ok).where(F.col("v").isNotNull())
    last = e.groupBy("post_id", F.col("v.country").alias("country")).agg(
        F.max_by(F.col("v.count"), F.col("pos")).alias("count"),
        F.first("posted_at").alias("posted_at"))
    return last.select("post_id", "country", floor_to_second(F.col("posted_at")).alias("ts"),
                       F.col("count").cast("long").alias("count"), F.lit(RAW).alias("granularity"))


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("post_id", "posted_at", "votes", "reason")


def vote_post_ingest(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    return vote_rows(classify(posts, keywords))
