"""Upkeep of the country dictionary: what its keywords add, and which ones it lacks."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold, joined_hashtags
from ..sources.store import materialise
from .dictionary import load_dictionary
from .tagging import FOLD_SQL, KEYWORDS_CTE_SQL, with_countries


def _outside_longer(keyword: str, keywords: tuple[str, ...]) -> str | None:
    """A pattern that finds ``keyword`` where no longer keyword covers it; None if no longer one holds it."""
    covers = []
    for longer in keywords:
        at = longer.find(keyword) if len(longer) > len(keyword) else -1
        while at >= 0:
            before, rest = re.escape(longer[:at]), re.escape(longer[at:])
            covers.append(f"(?!(?<={before}){rest})" if before else f"(?!{rest})")
            at = longer.find(keyword, at + 1)
    return "".join(covers) + re.escape(keyword) if covers else None


def keyword_yield(statuses: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per country and keyword: the original posts that it matches (``posts``), those that no
    other keyword of the country matches (``sole``), and those in which it occurs only
    inside longer keywords of any country (``nested``).

    Every match of a post becomes one small number, so only counts per keyword
    are shuffled, never texts.
    """
    d = load_dictionary(keywords)
    pairs = [(country, k) for country, ks in d.keywords for k in ks]
    schema = "code int, country string, keyword string"
    spark = statuses.sparkSession
    listed = spark.createDataFrame([(i, c, k) for i, (c, k) in enumerate(pairs)], schema)
    if not pairs:
        return listed.select("country", "keyword", *[F.lit(0).cast("long").alias(c) for c in ("posts", "sole", "nested")])
    text, tags = F.col("__text"), F.col("__tags")
    folded = statuses.where(F.col("retweeted_status").isNull()).select(
        F.coalesce(fold(F.col("text")), F.lit("")).alias("__text"),
        F.coalesce(fold(joined_hashtags(F.col("hashtags"))), F.lit("")).alias("__tags"))
    found = folded.select("*", *[(text.contains(k) | tags.contains(k)).alias(f"__m{i}") for i, (_, k) in enumerate(pairs)])

    def code(i: int) -> Column:
        country, keyword = pairs[i]
        others = [F.col(f"__m{j}") for j, (c, _) in enumerate(pairs) if c == country and j != i]
        sole = ~reduce(lambda a, b: a | b, others) if others else F.lit(True)
        outside = _outside_longer(keyword, d.folded_keywords())
        nested = ~(text.rlike(outside) | tags.rlike(outside)) if outside else F.lit(False)
        return F.when(F.col(f"__m{i}"), F.lit(4 * i) + 2 * sole.cast("int") + nested.cast("int"))

    codes = F.array_except(F.array(*[code(i) for i in range(len(pairs))]), F.array(F.lit(None).cast("int")))
    n = (found.select(F.explode_outer(codes).alias("c")).where(F.col("c").isNotNull())
         .groupBy("c").agg(F.count(F.lit(1)).alias("n"))
         .groupBy(F.shiftright("c", 2).alias("code"))
         .agg(F.sum("n").alias("posts"), F.sum(F.when(F.col("c").bitwiseAND(2) > 0, F.col("n"))).alias("sole"),
              F.sum(F.when(F.col("c").bitwiseAND(1) > 0, F.col("n"))).alias("nested")))
    return listed.join(n, "code", "left").select(
        "country", "keyword", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("posts", "sole", "nested")])


def keyword_candidates(statuses: DataFrame, keywords: DataFrame, k: int = 20) -> DataFrame:
    """Per country the ``k`` hashtags that accompany its mentions most beyond chance.

    Chance is the hashtag's share of all original posts; hashtags that hold a
    keyword already are left out. One pass counts everything: a NULL label
    stands for all posts, and so does a NULL hashtag.
    """
    none = F.array(F.lit(None).cast("string"))
    tags = F.array_except(F.transform(F.coalesce("hashtags", F.array().cast("array<string>")), lambda h: fold(h)),
                          F.array(F.lit(None).cast("string"), F.lit("")))
    posts = with_countries(statuses.where(F.col("retweeted_status").isNull()).select("text", "hashtags"), keywords)
    counts = (posts.select("countries", F.explode_outer(F.concat(tags, none)).alias("hashtag"))
              .select("hashtag", F.explode_outer(F.concat("countries", none)).alias("country"))
              .groupBy("hashtag", "country").agg(F.count(F.lit(1)).alias("together")))
    for word in load_dictionary(keywords).folded_keywords():
        counts = counts.where(F.col("hashtag").isNull() | ~F.col("hashtag").contains(word))
    counts = materialise(counts)
    everywhere = counts.where(F.col("hashtag").isNull())
    total = everywhere.where(F.col("country").isNull()).first()
    n = F.lit(total["together"] if total else 1)
    tagged = everywhere.where(F.col("country").isNotNull()).select("country", F.col("together").alias("c"))
    # A hashtag has at most one row per label, so its window is small.
    h = F.max(F.when(F.col("country").isNull(), F.col("together"))).over(Window.partitionBy("hashtag"))
    pairs = counts.where(F.col("hashtag").isNotNull()).withColumn("h", h).join(tagged, "country")

    def exact(x: Column) -> Column:
        return x.cast("decimal(18,0)")

    beyond = exact(F.col("together")) * exact(n) - exact(F.col("h")) * exact(F.col("c"))
    order = Window.partitionBy("country").orderBy(F.desc("beyond"), "hashtag")
    return (pairs.withColumn("beyond", beyond).where("beyond > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("country", "rank", "hashtag", "together", (F.col("beyond").cast("double") / n).alias("surplus")))


# DuckDB statement stating what the candidates are (independent check).
KEYWORD_CANDIDATES_SQL = (
    "WITH s AS (SELECT row_number() OVER () AS rid, hashtags, " + FOLD_SQL.format(x="text") + " AS t, "
    + FOLD_SQL.format(x="array_to_string(hashtags, ',')") + " AS h FROM statuses WHERE retweeted_status IS NULL), "
    + KEYWORDS_CTE_SQL + ", "
    "m AS (SELECT DISTINCT s.rid, kw.country FROM s JOIN kw ON contains(s.t, kw.k) OR contains(s.h, kw.k)), "
    "g AS (SELECT DISTINCT rid, " + FOLD_SQL.format(x="x") + " AS hashtag FROM (SELECT rid, unnest(hashtags) AS x FROM s) "
    "WHERE x <> ''), "
    "gh AS (SELECT hashtag, count(*) AS h FROM g WHERE NOT EXISTS (SELECT 1 FROM kw WHERE contains(g.hashtag, kw.k)) GROUP BY 1), "
    "mc AS (SELECT country, count(*) AS c FROM m GROUP BY 1), n AS (SELECT count(*) AS n FROM s), "
    "p AS (SELECT country, hashtag, count(*) AS together FROM m JOIN g USING (rid) GROUP BY ALL), "
    "b AS (SELECT country, hashtag, together, together * n - h * c AS beyond, n "
    "FROM p JOIN gh USING (hashtag) JOIN mc USING (country), n) "
    "SELECT country, row_number() OVER (PARTITION BY country ORDER BY beyond DESC, hashtag) AS rank, hashtag, together, "
    "beyond / n AS surplus FROM b WHERE beyond > 0 "
    "QUALIFY row_number() OVER (PARTITION BY country ORDER BY beyond DESC, hashtag) <= 20")
