"""How posts spread by retweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import hour_start


def post_spread(statuses: DataFrame) -> DataFrame:
    """Per retweeted post: its retweets, when half of them and the last were made, and its strongest UTC hour.

    Repeated deliveries of a retweet count once, at the earliest time. Retweets are
    counted per instant first and located by hour, so a post with most of all
    retweets costs a task its hours and the seconds of one hour.
    """
    inner = F.col("retweeted_status")
    made = (statuses.where(inner["status_id"].isNotNull())
            .groupBy(inner["status_id"].alias("post"), "status_id")
            .agg(F.min("created_at").alias("at"), F.min(inner["created_at"]).alias("posted_at")))
    instants = made.groupBy("post", "at").agg(F.count(F.lit(1)).alias("n"), F.min("posted_at").alias("posted_at")) \
        .withColumn("hour", hour_start(F.col("at")))
    hours = instants.groupBy("post", "hour").agg(
        F.sum("n").alias("n"), F.max("at").alias("last_at"), F.min("posted_at").alias("posted_at"))
    posts = hours.groupBy("post").agg(
        F.min("posted_at").alias("posted_at"), F.sum("n").alias("retweets"), F.max("last_at").alias("last_at"),
        F.min(F.struct((-F.col("n")).alias("n"), "hour")).alias("peak"))
    until = F.sum("n").over(Window.partitionBy("post").orderBy("hour"))
    # The hour in which half of the retweets is reached, and how many came before it.
    halves = (hours.withColumn("until", until).join(posts.select("post", "retweets"), "post")
              .where((2 * F.col("until") >= F.col("retweets")) & (2 * (F.col("until") - F.col("n")) < F.col("retweets")))
              .select("post", "hour", (F.col("until") - F.col("n")).alias("before"), "retweets"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("post").orderBy("at"))
    half = (instants.select("post", "hour", "at", "n").join(halves, ["post", "hour"]).withColumn("reached", reached)
            .where(2 * F.col("reached") >= F.col("retweets")).groupBy("post").agg(F.min("at").alias("half_at")))
    return posts.join(half, "post").select(
        F.col("post").alias("status_id"), "posted_at", "retweets", "half_at", "last_at",
        F.col("peak.hour").alias("peak_hour"), (-F.col("peak.n")).alias("peak_retweets"))


# DuckDB statement stating what the query computes (an independent check).
POST_SPREAD_SQL = (
    "WITH r AS (SELECT retweeted_status.status_id AS post, status_id, min(created_at) AS made, min(retweeted_status.created_at) AS posted_at "
    "FROM statuses WHERE retweeted_status.status_id IS NOT NULL GROUP BY ALL), "
    "n AS (SELECT *, row_number() OVER (PARTITION BY post ORDER BY made) AS i, count(*) OVER (PARTITION BY post) AS c FROM r), "
    "h AS (SELECT post, date_trunc('hour', made AT TIME ZONE 'UTC') AS hour, count(*) AS k FROM r GROUP BY post, hour "
    "QUALIFY row_number() OVER (PARTITION BY post ORDER BY k DESC, hour) = 1) "
    "SELECT n.post AS status_id, min(posted_at) AT TIME ZONE 'UTC' AS posted_at, count(*) AS retweets, "
    "min(made) FILTER (2 * i >= c) AT TIME ZONE 'UTC' AS half_at, max(made) AT TIME ZONE 'UTC' AS last_at, "
    "any_value(h.hour) AS peak_hour, any_value(h.k) AS peak_retweets FROM n JOIN h USING (post) GROUP BY n.post")
