"""Mention counts: per 10-second pane, per local hour, and per batch.

Each count is an ``explode`` of the matched labels followed by a hash
aggregate; Spark's partial (map-side) aggregation collapses hot labels before
the shuffle, so a label holding a third of all rows does not skew a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import PANE_SECONDS, MICROS_PER_SECOND, hour_start, pane_start
from .dictionary import UNION_LABEL, supported_countries
from .tagging import with_countries


def tagged_originals(statuses: DataFrame, keywords: DataFrame, *keep: str) -> DataFrame:
    """Original posts (repeats kept) with created_at, the columns ``keep`` and their matched labels."""
    originals = statuses.where(F.col("retweeted_status").isNull()) \
        .select("created_at", "text", "hashtags", *keep)
    return with_countries(originals, keywords) \
        .select("created_at", *keep, "countries")


def explode_labels(tagged: DataFrame, *keep: str) -> DataFrame:
    """One row per (row, matched label).

    ``explode_outer`` plus a NULL filter, rather than ``explode``: the latter
    makes the optimizer infer a ``size(countries) > 0`` filter below the
    projection and evaluate the tagging expression twice.
    """
    return tagged.select(*keep, F.explode_outer("countries").alias("country")) \
        .where(F.col("country").isNotNull())


def mentions_from_tagged(tagged: DataFrame, pane_seconds: int = PANE_SECONDS) -> DataFrame:
    """Per-pane label counts from original posts that already carry ``countries``."""
    t = tagged.withColumn("window_start", pane_start(F.col("created_at"), pane_seconds))
    return (explode_labels(t, "window_start")
            .groupBy("window_start", "country").agg(F.count(F.lit(1)).alias("count")))


def country_mentions(statuses: DataFrame, keywords: DataFrame,
                     pane_seconds: int = PANE_SECONDS, eu_total: bool = False,
                     union_label: str = UNION_LABEL) -> DataFrame:
    """Original posts per label in each epoch-aligned pane (default 10 s).

    A post counts once for each label it matches. With ``eu_total`` the union
    label additionally counts every original post in the pane (the formula as
    first written, in which a post tagged with the union counts twice).
    """
    t = tagged_originals(statuses, keywords) \
        .withColumn("window_start", pane_start(F.col("created_at"), pane_seconds))
    mentions = mentions_from_tagged(t, pane_seconds)
    if not eu_total:
        return mentions
    originals = t.groupBy("window_start").agg(F.count(F.lit(1)).alias("__n")) \
        .withColumn("country", F.lit(union_label))
    return (mentions.join(originals, ["window_start", "country"], "full")
            .select("window_start", "country",
                    (F.coalesce("count", F.lit(0)) + F.coalesce("__n", F.lit(0)))
                    .cast("long").alias("count")))


def hourly_mentions(statuses: DataFrame, keywords: DataFrame, tz: str = "UTC",
                    union_label: str = UNION_LABEL) -> DataFrame:
    """Original posts mentioning each charted country per local hour (union left out).

    The restriction to charted labels is a semi-join; adaptive execution
    broadcasts the label side once its measured size is known to be small.
    """
    t = tagged_originals(statuses, keywords)
    counts = (explode_labels(t.withColumn("hour", hour_start(F.col("created_at"), tz)), "hour")
              .where(F.col("country") != F.lit(union_label))
              .groupBy("country", "hour").agg(F.count(F.lit(1)).alias("mentions")))
    return counts.join(supported_countries(keywords, union_label), "country", "left_semi")


def mention_surges(statuses: DataFrame, keywords: DataFrame, hours: int = 24, deviations: int = 3,
                   union_label: str = UNION_LABEL) -> DataFrame:
    """UTC hours whose mentions exceed the mean of the ``hours`` before by over ``deviations`` standard deviations.

    Hours without mentions count as 0. An hour is judged only if posts reach
    back ``hours`` before it. The comparison is made in whole numbers, both
    sides times ``hours`` and squared, so rounding can't turn equality into a surge.
    """
    counts = hourly_mentions(statuses, keywords, "UTC", union_label)
    before = Window.partitionBy("country").orderBy(F.unix_seconds("hour")).rangeBetween(-hours * 3600, -1)
    exact = F.col("mentions").cast("decimal(18,0)")
    total = F.coalesce(F.sum("mentions").over(before), F.lit(0)).cast("decimal(18,0)")
    squares = F.coalesce(F.sum(exact * exact).over(before), F.lit(0)).cast("decimal(38,0)")
    judged = counts.withColumn("total", total).withColumn("squares", squares) \
        .withColumn("above", (exact * hours - F.col("total")).cast("decimal(18,0)")) \
        .withColumn("spread", F.col("squares") * hours - F.col("total") * F.col("total"))
    first = statuses.agg(F.min("created_at").alias("t")).first()["t"]
    start = F.unix_seconds(hour_start(F.lit(first).cast("timestamp"))) + hours * 3600
    return (judged.where((F.col("above") > 0) & (F.col("above") * F.col("above") > F.col("spread") * deviations ** 2)
                         & (F.unix_seconds("hour") >= start))
            .select("country", "hour", "mentions", (F.col("total").cast("double") / hours).alias("mean"),
                    (F.sqrt(F.col("spread").cast("double")) / hours).alias("deviation")))


def _pane_spine(lo_hi: DataFrame, pane_seconds: int) -> DataFrame:
    """Every pane start between the bounds of a one-row (lo, hi) frame.

    The spine is generated per fixed-size chunk of panes, so no single task
    materialises the whole range.
    """
    step = pane_seconds * MICROS_PER_SECOND
    chunk = 100_000
    chunks = lo_hi.select(
        "lo", "hi",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("hi") - F.col("lo")) / F.lit(step * chunk)).cast("long")))
        .alias("c")).repartition("c")
    return chunks.select(F.explode(F.sequence(
        F.col("lo") + F.col("c") * step * chunk,
        F.least(F.col("hi"), F.col("lo") + (F.col("c") + 1) * step * chunk - step),
        F.lit(step))).alias("us")).select(F.timestamp_micros("us").alias("window_start"))


def batch_counts(statuses: DataFrame, pane_seconds: int = PANE_SECONDS) -> DataFrame:
    """Delivered posts per pane of creation time, showing empty panes in between."""
    counts = (statuses.select(pane_start(F.col("created_at"), pane_seconds).alias("window_start"))
              .groupBy("window_start").agg(F.count(F.lit(1)).alias("statuses")))
    bounds = counts.agg(F.unix_micros(F.min("window_start")).alias("lo"),
                        F.unix_micros(F.max("window_start")).alias("hi")) \
        .where(F.col("lo").isNotNull())
    spine = _pane_spine(bounds, pane_seconds)
    return (spine.join(counts, "window_start", "left")
            .select("window_start", F.coalesce("statuses", F.lit(0)).cast("long").alias("statuses")))


def traffic_stats(statuses: DataFrame, keywords: DataFrame, pane_seconds: int = PANE_SECONDS) -> DataFrame:
    """Running traffic statistics per label, over panes from the label's first
    non-empty pane through the last pane holding any post.

    count = panes in that span, avg = mean pane count (empty panes are 0),
    max = largest pane count. Computed from the non-empty panes only: the
    number of empty panes follows from the span, so nothing is zero-filled.
    """
    per_pane = country_mentions(statuses, keywords, pane_seconds)
    last = statuses.agg(F.max(F.unix_micros(pane_start(F.col("created_at"), pane_seconds)))).first()[0]
    return traffic_from_panes(per_pane, last, pane_seconds)


def traffic_from_panes(per_pane: DataFrame, last_pane_micros: int | None,
                       pane_seconds: int = PANE_SECONDS) -> DataFrame:
    """Traffic statistics from (window_start, country, count) pane counts and
    the start (epoch microseconds) of the last pane holding any post. Serves
    the streaming job too, over its per-batch mention partials."""
    stats = per_pane.groupBy(F.col("country").alias("key")).agg(
        F.unix_micros(F.min("window_start")).alias("first"), F.sum("count").alias("total"),
        F.max("count").alias("largest"))
    return over_span(stats, last_pane_micros, pane_seconds)


def over_span(stats: DataFrame, last_pane_micros: int | None, pane_seconds: int = PANE_SECONDS) -> DataFrame:
    """Traffic statistics from each key's ``first`` pane (epoch microseconds), ``total`` and ``largest`` count."""
    step = pane_seconds * MICROS_PER_SECOND
    panes = ((F.lit(last_pane_micros or 0) - F.col("first")) / F.lit(step)).cast("long") + 1
    return stats.select("key", panes.alias("count"), (F.col("total") / panes).cast("double").alias("avg"),
                        F.col("largest").cast("long").alias("max"))


# DuckDB statements stating what the counts compute (independent checks).
def tagged_originals_sql(*keep: str, source: str = "statuses") -> str:
    from .tagging import FOLD_SQL, KEYWORDS_CTE_SQL
    cols = ", ".join(["created_at", *keep])
    return (
        "s AS (SELECT row_number() OVER () AS rid, " + cols + ", "
        + FOLD_SQL.format(x="text") + " AS t, "
        + FOLD_SQL.format(x="array_to_string(hashtags, ',')") + " AS h "
        "FROM " + source + " WHERE retweeted_status IS NULL), " + KEYWORDS_CTE_SQL + ", "
        "m AS (SELECT DISTINCT rid, " + cols + ", country FROM s JOIN kw "
        "ON contains(s.t, kw.k) OR contains(s.h, kw.k))")


_PANE_SQL = "to_timestamp(floor(epoch({x}) / 10) * 10) AT TIME ZONE 'UTC'"

COUNTRY_MENTIONS_SQL = (
    "WITH " + tagged_originals_sql() + " SELECT " + _PANE_SQL.format(x="created_at")
    + " AS window_start, country, count(*)::BIGINT AS count FROM m GROUP BY ALL")

EU_TOTAL_SQL = (
    "WITH " + tagged_originals_sql() + ", "
    "cm AS (SELECT " + _PANE_SQL.format(x="created_at") + " AS window_start, country, count(*) AS n "
    "FROM m GROUP BY ALL), "
    "o AS (SELECT " + _PANE_SQL.format(x="created_at") + " AS window_start, 'EU' AS country, count(*) AS n "
    "FROM statuses WHERE retweeted_status IS NULL GROUP BY ALL) "
    "SELECT window_start, country, sum(n)::BIGINT AS count FROM "
    "(SELECT * FROM cm UNION ALL SELECT * FROM o) GROUP BY ALL")

HOURLY_MENTIONS_SQL = (
    "WITH " + tagged_originals_sql() + " SELECT country, date_trunc('hour', created_at AT TIME ZONE 'UTC') "
    "AS hour, count(*)::BIGINT AS mentions FROM m WHERE country <> 'EU' GROUP BY ALL")

MENTION_SURGES_SQL = (
    "WITH h AS (" + HOURLY_MENTIONS_SQL + "), "
    "j AS (SELECT a.country, a.hour, a.mentions, coalesce(sum(b.mentions), 0)::BIGINT AS s, "
    "coalesce(sum(b.mentions * b.mentions), 0)::BIGINT AS q FROM h a LEFT JOIN h b ON b.country = a.country "
    "AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 24 HOUR GROUP BY ALL) "
    "SELECT country, hour, mentions, s / 24 AS mean, sqrt(24 * q - s * s) / 24 AS deviation FROM j "
    "WHERE 24 * mentions > s AND (24 * mentions - s) * (24 * mentions - s) > 9 * (24 * q - s * s) "
    "AND hour - INTERVAL 24 HOUR >= (SELECT date_trunc('hour', min(created_at) AT TIME ZONE 'UTC') FROM statuses)")

RESTARTED_MENTIONS_SQL = (
    "WITH " + tagged_originals_sql(source="(" + " UNION ALL ".join(f"SELECT * FROM arrivals_{i}" for i in (1, 2, 3, 4)) + ")")
    + " SELECT country, " + _PANE_SQL.format(x="created_at") + " AS ts, count(*)::BIGINT AS count, "
    "'MILLISECOND' AS granularity FROM m GROUP BY ALL")

BATCH_COUNTS_SQL = (
    "WITH c AS (SELECT " + _PANE_SQL.format(x="created_at") + " AS ws, count(*) AS n FROM statuses GROUP BY 1), "
    "b AS (SELECT min(ws) AS lo, max(ws) AS hi FROM c), "
    "sp AS (SELECT unnest(generate_series(lo, hi, INTERVAL 10 SECOND)) AS window_start FROM b) "
    "SELECT sp.window_start, coalesce(c.n, 0)::BIGINT AS statuses FROM sp LEFT JOIN c ON sp.window_start = c.ws")

TRAFFIC_STATS_SQL = (
    "WITH " + tagged_originals_sql() + ", "
    "p AS (SELECT floor(epoch(created_at) / 10)::BIGINT AS pane, country, count(*) AS c FROM m GROUP BY ALL), "
    "last AS (SELECT max(floor(epoch(created_at) / 10))::BIGINT AS lp FROM statuses), "
    "k AS (SELECT country, min(pane) AS fp, sum(c) AS tot, max(c) AS mx FROM p GROUP BY country) "
    "SELECT country AS key, (lp - fp + 1)::BIGINT AS count, tot / (lp - fp + 1) AS avg, mx::BIGINT AS max "
    "FROM k, last")
