"""Who is behind the mentions: authors per country and day, and authors that others amplify."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import day_start
from ..sources.store import materialise
from .mentions import explode_labels, tagged_originals, tagged_originals_sql


def mention_voices(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per country and UTC day: mentions, distinct authors, and the author with the most mentions.

    Rows are summed per author first, so a country or author with a large
    share of all posts reaches no task whole.
    """
    t = tagged_originals(statuses, keywords, "user_name").withColumn("day", day_start(F.col("created_at")))
    each = (explode_labels(t, "day", "user_name").groupBy("country", "day", "user_name")
            .agg(F.count(F.lit(1)).alias("n")))
    named = F.col("user_name").isNotNull()
    first = F.min(F.when(named, F.struct((-F.col("n")).alias("n"), "user_name")))
    days = each.groupBy("country", "day").agg(
        F.sum("n").alias("mentions"), F.count("user_name").alias("authors"), first.alias("first"))
    most = F.coalesce(-F.col("first.n"), F.lit(0)).cast("long")
    return days.select("country", "day", "mentions", "authors", F.col("first.user_name").alias("loudest"),
                       most.alias("loudest_mentions"), (most / F.col("mentions")).alias("loudest_share"))


def author_influence(statuses: DataFrame, damping: float = 0.85, tolerance: float = 1e-11, steps: int = 8) -> DataFrame:
    """PageRank of authors over retweets: a retweet is a link from its author to the original's.

    An author without links of their own passes their value to all authors alike. That
    adds the same amount to everyone, so it only scales the result: the loop
    leaves it out and the last step scales the values to the sum 1. ``steps`` rounds
    run as one plan; its result is written, which cuts the lineage. The
    loop ends once a write changes the values by less than ``tolerance`` of their sum.
    """
    links = (statuses.select(F.col("user_name").alias("source"), F.col("retweeted_status.user_name").alias("user"))
             .where(F.col("source") != F.col("user")).groupBy("source", "user").agg(F.count(F.lit(1)).alias("n")))
    links = materialise(links)
    sent = links.groupBy("source").agg(F.sum("n").alias("sent"))
    shares = materialise(links.join(sent, "source").select(
        "source", "user", (F.lit(damping) * F.col("n") / F.col("sent")).alias("share")))
    received = links.groupBy("user").agg(F.sum("n").alias("retweets"))
    authors = materialise(sent.select(F.col("source").alias("user")).join(received, "user", "full")
                          .select("user", F.coalesce("retweets", F.lit(0)).cast("long").alias("retweets")))
    base = authors.select("user", F.lit(1.0).alias("value"))
    values, total = base, None
    while total is None or total["change"] > tolerance * total["value"]:
        fresh = values
        for _ in range(steps):
            passed = shares.join(fresh.withColumnRenamed("user", "source"), "source").select(
                "user", (F.col("share") * F.col("value")).alias("value"))
            fresh = base.unionByName(passed).groupBy("user").agg(F.sum("value").alias("value"))
        fresh = materialise(fresh)
        total = fresh.join(values.withColumnRenamed("value", "old"), "user").agg(
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
            F.coalesce(F.sum(F.abs(F.col("value") - F.col("old"))), F.lit(0.0)).alias("change")).first()
        values = fresh
    return values.join(authors, "user").select("user", (F.col("value") / F.lit(total["value"])).alias("influence"), "retweets")


# DuckDB statement stating what the voices are (independent check).
MENTION_VOICES_SQL = (
    "WITH " + tagged_originals_sql("user_name") + ", "
    "a AS (SELECT country, date_trunc('day', created_at AT TIME ZONE 'UTC') AS day, user_name, count(*) AS n FROM m GROUP BY ALL), "
    "l AS (SELECT country, day, user_name, n FROM a WHERE user_name IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY country, day ORDER BY n DESC, user_name) = 1) "
    "SELECT a.country, a.day, sum(a.n)::BIGINT AS mentions, count(a.user_name) AS authors, any_value(l.user_name) AS loudest, "
    "coalesce(any_value(l.n), 0) AS loudest_mentions, coalesce(any_value(l.n), 0) / sum(a.n) AS loudest_share "
    "FROM a LEFT JOIN l USING (country, day) GROUP BY a.country, a.day")
