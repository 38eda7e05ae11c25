"""What a stream of mentions loses when it stops waiting for late posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tagging import with_countries

#: Messages whose order is followed in one task, as a power of two of feed positions.
RUN_BITS = 16


def late_losses(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per delay in whole minutes: the posts that came so late, and the posts and votes lost by waiting no longer.

    ``posts`` are parsed messages with their ``msg_offset``. A post is late by the time
    between its creation and the latest creation among earlier messages. The feed is
    cut into runs of positions, which are unique, so no run is large; the latest
    creation before a run comes from one row per run.
    """
    tagged = with_countries(posts.select("msg_offset", "created_at", "text", "hashtags", F.col("retweeted_status").isNull().alias("original")), keywords)
    rows = tagged.select("msg_offset", F.unix_micros("created_at").alias("at"), F.shiftright("msg_offset", RUN_BITS).alias("run"),
                         F.when(F.col("original"), F.size("countries")).otherwise(0).alias("votes"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("run").agg(F.max("at").alias("latest")).select(
        "run", F.max("latest").over(before.orderBy("run")).alias("latest"))
    own = F.max("at").over(before.partitionBy("run").orderBy("msg_offset"))
    # Null before the first message, which is on time.
    lag = F.greatest(F.greatest("own", "latest") - F.col("at"), F.lit(0))
    each = (rows.withColumn("own", own).join(runs, "run").withColumn("delay_minutes", F.ceil(lag / F.lit(60 * 10**6)).cast("long"))
            .groupBy("delay_minutes").agg(F.count(F.lit(1)).alias("posts"), F.sum("votes").alias("votes")))
    # One row per minute of delay.
    later = before.orderBy(F.desc("delay_minutes"))
    none = F.lit(0).cast("long")
    return each.select("delay_minutes", "posts", F.coalesce(F.sum("posts").over(later), none).alias("lost_posts"),
                       F.coalesce(F.sum("votes").over(later), none).alias("lost_votes"))
