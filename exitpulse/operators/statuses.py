"""Per-post projections: originals, retweet resolution, popularity, and the
compact record the tweet store keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import STATUS_FIELDS
from .tagging import FOLD_SQL, KEYWORDS_CTE_SQL, empty_to_null, with_countries


def originals_only(statuses: DataFrame) -> DataFrame:
    """Drop retweets (any non-NULL ``retweeted_status``), keeping the nine post columns."""
    return statuses.where(F.col("retweeted_status").isNull()).select(*STATUS_FIELDS)


def resolve_retweets(statuses: DataFrame) -> DataFrame:
    """Replace each retweet by the post it embeds, one level deep.

    ``created_at`` stays the delivered row's own time; ``delivered_id`` is the
    delivered row's id. Nested NULL fields stay NULL.
    """
    rt = F.col("retweeted_status")
    is_rt = rt.isNotNull()
    cols = [F.col("status_id").alias("delivered_id")]
    for name in STATUS_FIELDS:
        if name == "created_at":
            cols.append(F.col("created_at"))
        else:
            cols.append(F.when(is_rt, rt.getField(name)).otherwise(F.col(name)).alias(name))
    return statuses.select(*cols)


def popularity_expr(fav: Column, rts: Column) -> Column:
    """Favourites plus retweets, in 64 bits."""
    return fav.cast("long") + rts.cast("long")


def popularity(statuses: DataFrame) -> DataFrame:
    """Score each delivered post's resolved original by favourites plus retweets."""
    r = resolve_retweets(statuses)
    return r.select("delivered_id", "status_id",
                    popularity_expr(F.col("favorite_count"), F.col("retweet_count"))
                    .alias("popularity"))


def gated_favorites(fav: Column, favorited: Column, retweeted: Column) -> Column:
    """The favourite count credited on storing: kept only when the reading
    account favourited or retweeted the post, else 0."""
    flag = F.coalesce(favorited, F.lit(False)) | F.coalesce(retweeted, F.lit(False))
    return F.when(flag, fav).otherwise(F.lit(0)).cast("int")


def build_tweet(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compact store records of original posts (repeats kept); countries
    sorted, an empty array when none."""
    originals = statuses.where(F.col("retweeted_status").isNull()).select(
        "status_id", "created_at", "text", "hashtags", "favorite_count",
        "is_favorited", "is_retweeted")
    return records_from_tagged(with_countries(originals, keywords))


def records_from_tagged(tagged: DataFrame) -> DataFrame:
    """Store records from original posts that already carry ``countries``."""
    return tagged.select(
        "status_id",
        F.col("created_at").alias("received_at"),
        gated_favorites(F.col("favorite_count"), F.col("is_favorited"),
                        F.col("is_retweeted")).alias("favorite_count"),
        F.lit(0).cast("int").alias("favorite_count_lambda"),
        "countries")


def delivered_countries(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per post the labels that any of its deliveries matches, sorted, NULL when none.

    A post is delivered as an original and inside each of its retweets; every
    delivery is tagged on its own text and hashtags.
    """
    own = F.when(F.col("retweeted_status").isNull(), F.struct("status_id", "text", "hashtags"))
    rt = F.struct(*[F.col("retweeted_status").getField(c).alias(c) for c in ("status_id", "text", "hashtags")])
    posts = statuses.select(F.coalesce(own, rt).alias("p")).select("p.*").where(F.col("status_id").isNotNull())
    each = with_countries(posts, keywords).select("status_id", F.explode_outer("countries").alias("country"))
    return each.groupBy("status_id").agg(empty_to_null(F.array_sort(F.collect_set("country"))).alias("countries"))


def tweet_documents(built: DataFrame) -> DataFrame:
    """Stored form of built records: an empty country set becomes NULL."""
    return built.withColumn("countries", empty_to_null(F.array_sort(F.array_distinct("countries"))))


# DuckDB statements stating what the projections compute (independent checks).
_POST_COLS_SQL = ("status_id, created_at AT TIME ZONE 'UTC' AS created_at, text, hashtags, user_name, "
                  "favorite_count, retweet_count, is_favorited, is_retweeted")

STATUS_SOURCE_SQL = ("SELECT " + _POST_COLS_SQL + ", retweeted_status FROM statuses")

ORIGINALS_ONLY_SQL = "SELECT " + _POST_COLS_SQL + " FROM statuses WHERE retweeted_status IS NULL"


def _pick_sql(f: str) -> str:
    return f"CASE WHEN retweeted_status IS NOT NULL THEN retweeted_status.{f} ELSE {f} END AS {f}"


RESOLVE_RETWEETS_SQL = (
    "SELECT status_id AS delivered_id, " + _pick_sql("status_id") + ", "
    "created_at AT TIME ZONE 'UTC' AS created_at, "
    + ", ".join(_pick_sql(f) for f in ("text", "hashtags", "user_name", "favorite_count",
                                          "retweet_count", "is_favorited", "is_retweeted"))
    + " FROM statuses")

POPULARITY_SQL = (
    "SELECT delivered_id, status_id, CAST(favorite_count AS BIGINT) + retweet_count AS popularity "
    "FROM (" + RESOLVE_RETWEETS_SQL + ")")


def _built_sql() -> str:
    return (
        "WITH s AS (SELECT row_number() OVER () AS rid, status_id, created_at, favorite_count, "
        "is_favorited, is_retweeted, " + FOLD_SQL.format(x="text") + " AS t, "
        + FOLD_SQL.format(x="array_to_string(hashtags, ',')") + " AS h FROM statuses "
        "WHERE retweeted_status IS NULL), " + KEYWORDS_CTE_SQL + ", "
        "m AS (SELECT s.rid, list_sort(list_distinct(list(kw.country))) AS c FROM s JOIN kw "
        "ON contains(s.t, kw.k) OR contains(s.h, kw.k) GROUP BY s.rid) "
        "SELECT s.status_id, s.created_at AT TIME ZONE 'UTC' AS received_at, "
        "CASE WHEN coalesce(s.is_favorited, false) OR coalesce(s.is_retweeted, false) "
        "THEN s.favorite_count ELSE 0 END AS favorite_count, 0 AS favorite_count_lambda, "
        "{countries} AS countries FROM s LEFT JOIN m USING (rid)")


BUILD_TWEET_SQL = _built_sql().format(countries="coalesce(m.c, [])")

TWEET_DOCUMENTS_SQL = _built_sql().format(countries="m.c")

RETAGGED_STORE_SQL = (
    "WITH s AS (SELECT row_number() OVER () AS rid, status_id, " + FOLD_SQL.format(x="text") + " AS t, "
    + FOLD_SQL.format(x="array_to_string(hashtags, ',')") + " AS h FROM "
    "(SELECT status_id, text, hashtags FROM statuses WHERE retweeted_status IS NULL UNION ALL "
    "SELECT retweeted_status.status_id, retweeted_status.text, retweeted_status.hashtags FROM statuses "
    "WHERE retweeted_status IS NOT NULL)), " + KEYWORDS_CTE_SQL + ", "
    "n AS (SELECT status_id, coalesce(list_sort(list_distinct(list(country))), []) AS labels FROM s "
    "LEFT JOIN kw ON contains(t, k) OR contains(h, k) WHERE status_id IS NOT NULL GROUP BY 1), "
    "j AS (SELECT w.*, labels, labels IS NOT NULL AND labels <> "
    "list_sort(list_distinct(list_filter(coalesce(countries, []), lambda x: x IS NOT NULL))) AS changed "
    "FROM tweet_store w LEFT JOIN n USING (status_id)) "
    "SELECT doc_id, status_id, received_at AT TIME ZONE 'UTC' AS received_at, favorite_count, favorite_count_lambda, "
    "CASE WHEN NOT changed THEN countries WHEN len(labels) > 0 THEN labels END AS countries, changed FROM j")
