"""Read-only jobs over a folder of tables: (spark, root, **params) -> DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import authors, dictionary, favorites, keywords, lateness, leaderboards, mentions, reports, rollup, spread
from ..operators import statuses as st
from ..operators import tagging, tweets
from ..functions.time import day_start, hour_start
from ..schemas import RAW
from ..sources import feed
from ..sources.tables import Tables
from . import defaults as D


def _minus_hours(as_of: str, hours: int) -> str:
    t = dt.datetime.fromisoformat(as_of) - dt.timedelta(hours=hours)
    return t.isoformat(sep=" ")


# -- dictionary ------------------------------------------------------------
def keyword_list(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.keyword_list(Tables(spark, root).country_keywords())


def supported_countries(spark: SparkSession, root: str) -> DataFrame:
    return dictionary.supported_countries(Tables(spark, root).country_keywords())


# -- posts -----------------------------------------------------------------
def status_source(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).statuses()


def originals_only(spark: SparkSession, root: str) -> DataFrame:
    return st.originals_only(Tables(spark, root).statuses())


def resolve_retweets(spark: SparkSession, root: str) -> DataFrame:
    return st.resolve_retweets(Tables(spark, root).statuses())


def popularity(spark: SparkSession, root: str) -> DataFrame:
    return st.popularity(Tables(spark, root).statuses())


def tag_countries(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tagging.tag_countries(t.statuses(), t.country_keywords())


def track_filter(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tagging.track_filter(t.statuses(), t.country_keywords())


def build_tweet(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.build_tweet(t.statuses(), t.country_keywords())


def tweet_documents(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return st.tweet_documents(st.build_tweet(t.statuses(), t.country_keywords()))


# -- mentions --------------------------------------------------------------
def country_mentions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mentions.country_mentions(t.statuses(), t.country_keywords())


def eu_total(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mentions.country_mentions(t.statuses(), t.country_keywords(), eu_total=True)


def hourly_mentions(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    t = Tables(spark, root)
    return mentions.hourly_mentions(t.statuses(), t.country_keywords(), tz)


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    return mentions.batch_counts(Tables(spark, root).statuses())


def traffic_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mentions.traffic_stats(t.statuses(), t.country_keywords())


# -- leaderboards ----------------------------------------------------------
def window_popularity(spark: SparkSession, root: str, as_of: str = D.AS_OF) -> DataFrame:
    return leaderboards.window_popularity(Tables(spark, root).statuses(), as_of)


def window_user_counts(spark: SparkSession, root: str, as_of: str = D.AS_OF) -> DataFrame:
    return leaderboards.window_user_counts(Tables(spark, root).statuses(), as_of)


def window_active_users(spark: SparkSession, root: str, as_of: str = D.AS_OF) -> DataFrame:
    return leaderboards.window_active_users(Tables(spark, root).statuses(), as_of)


def top_tweets(spark: SparkSession, root: str, as_of: str = D.AS_OF, k: int = D.TOP_K) -> DataFrame:
    return leaderboards.top_tweets(Tables(spark, root).statuses(), as_of, k)


def top_users(spark: SparkSession, root: str, as_of: str = D.AS_OF, k: int = D.TOP_K) -> DataFrame:
    return leaderboards.top_users(Tables(spark, root).statuses(), as_of, k)


def popularity_history(spark: SparkSession, root: str, k: int = D.TOP_K) -> DataFrame:
    return leaderboards.popularity_history(Tables(spark, root).statuses(), k)


def user_leaderboard_history(spark: SparkSession, root: str, k: int = D.TOP_K) -> DataFrame:
    return leaderboards.user_leaderboard_history(Tables(spark, root).statuses(), k)


# -- tweet store -----------------------------------------------------------
def tweet_store_scan(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).tweet_store()


def tweets_after(spark: SparkSession, root: str, t: str | None = None) -> DataFrame:
    return tweets.tweets_after(Tables(spark, root).tweet_store(), t or _minus_hours(D.AS_OF, 12))


def tweets_before(spark: SparkSession, root: str, t: str = D.BEFORE_T) -> DataFrame:
    return tweets.tweets_before(Tables(spark, root).tweet_store(), t)


def tweets_lambda_above(spark: SparkSession, root: str, n: int = 0) -> DataFrame:
    return tweets.tweets_lambda_above(Tables(spark, root).tweet_store(), n)


def tweets_untagged(spark: SparkSession, root: str, t: str | None = None) -> DataFrame:
    return tweets.tweets_untagged(Tables(spark, root).tweet_store(), t or _minus_hours(D.AS_OF, 24))


def tweets_by_countries(spark: SparkSession, root: str, wanted=D.WANTED_COUNTRIES) -> DataFrame:
    return tweets.tweets_by_countries(Tables(spark, root).tweet_store(), wanted)


def tweet_by_id(spark: SparkSession, root: str, x: int | None = None) -> DataFrame:
    store = Tables(spark, root).tweet_store()
    if x is None:
        x = store.agg(F.min("status_id")).first()[0]
        if x is None:
            return store.limit(0)
    return tweets.tweet_by_id(store, x)


def tweets_refreshable(spark: SparkSession, root: str) -> DataFrame:
    return tweets.tweets_refreshable(Tables(spark, root).tweet_store())


def dedupe_tweets(spark: SparkSession, root: str) -> DataFrame:
    return tweets.dedupe_tweets(Tables(spark, root).tweet_store())


def refresh_candidates(spark: SparkSession, root: str, as_of: str = D.AS_OF,
                       cap: int | None = D.REFRESH_CAP) -> DataFrame:
    return tweets.refresh_candidates(Tables(spark, root).tweet_store(), as_of, cap)


def latest_tweets(spark: SparkSession, root: str) -> DataFrame:
    return tweets.latest_tweets(Tables(spark, root).tweet_store())


def tweet_store_page(spark: SparkSession, root: str, page_no: int = 3, size: int = 100) -> DataFrame:
    return tweets.tweet_store_page(Tables(spark, root).tweet_store(), page_no, size)


def status_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return tweets.status_lookup(t.tweet_store(), t.statuses())


# -- favourites ------------------------------------------------------------
def favorite_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return favorites.favorite_lookup(t.tweet_store(), t.favorite_snapshot())


def favorite_deltas(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return favorites.favorite_deltas(favorites.favorite_lookup(t.tweet_store(), t.favorite_snapshot()))


def favorite_votes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    d = favorites.favorite_deltas(favorites.favorite_lookup(t.tweet_store(), t.favorite_snapshot()))
    return favorites.favorite_votes(d, t.country_keywords())


def country_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    kw = t.country_keywords()
    d = favorites.favorite_deltas(favorites.favorite_lookup(t.tweet_store(), t.favorite_snapshot()))
    return favorites.country_zero_fill(favorites.favorite_votes(d, kw), kw)


# -- reports ---------------------------------------------------------------
def _report(spark: SparkSession, root: str, country: str):
    t = Tables(spark, root)
    return t.report_data(), reports.validate_country(t.country_keywords(), country), t


def report_series(spark: SparkSession, root: str, country: str = D.REPORT_COUNTRY,
                  granularity: str = D.REPORT_GRANULARITY) -> DataFrame:
    r, c, _ = _report(spark, root, country)
    return reports.report_series(r, c, granularity)


def report_since(spark: SparkSession, root: str, country: str = D.REPORT_COUNTRY,
                 begin: str | None = None) -> DataFrame:
    r, c, _ = _report(spark, root, country)
    return reports.report_since(r, c, RAW, begin or _minus_hours(D.AS_OF, 24))


def report_between(spark: SparkSession, root: str, country: str = D.REPORT_COUNTRY,
                   begin: str = D.BETWEEN_BEGIN, end: str = D.BETWEEN_END) -> DataFrame:
    r, c, _ = _report(spark, root, country)
    return reports.report_between(r, c, RAW, begin, end)


def report_page(spark: SparkSession, root: str, page_no: int = 0, size: int = 100,
                country: str = D.REPORT_COUNTRY, begin: str = D.BETWEEN_BEGIN,
                end: str = D.BETWEEN_END) -> DataFrame:
    r, c, _ = _report(spark, root, country)
    return reports.report_page(r, c, RAW, begin, end, page_no, size)


def full_report(spark: SparkSession, root: str, country: str = D.REPORT_COUNTRY,
                granularity: str = D.REPORT_GRANULARITY) -> DataFrame:
    r, c, _ = _report(spark, root, country)
    return reports.full_report(r, c, granularity)


def report_pairs(spark: SparkSession, root: str, country: str = D.REPORT_COUNTRY,
                 granularity: str = D.REPORT_GRANULARITY) -> DataFrame:
    r, c, _ = _report(spark, root, country)
    return reports.report_pairs(r, c, granularity)


def report_24h(spark: SparkSession, root: str, country: str = D.REPORT_COUNTRY,
               as_of: str = D.AS_OF) -> DataFrame:
    r, c, _ = _report(spark, root, country)
    return reports.report_24h(r, c, as_of)


def dashboard_series(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.dashboard_series(t.report_data(), t.country_keywords())


def stacked_series(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.stacked_series(t.report_data(), t.country_keywords())


def report_census(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.report_census(t.report_data(), t.country_keywords())


def store_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.store_totals(t.report_data(), t.tweet_store())


def time_bucket(spark: SparkSession, root: str, tz: str = "Europe/Warsaw") -> DataFrame:
    r = Tables(spark, root).report_data()
    return r.select("id", "ts", hour_start(F.col("ts"), tz).alias("hour_start"),
                    day_start(F.col("ts"), tz).alias("day_start"))


# -- rollups ---------------------------------------------------------------
def rollup_hourly(spark: SparkSession, root: str, as_of: str = D.AS_OF, tz: str = "UTC") -> DataFrame:
    return rollup.rollup_hourly(Tables(spark, root).report_data(), as_of, tz)


def rollup_daily(spark: SparkSession, root: str, as_of: str = D.AS_OF, tz: str = "UTC") -> DataFrame:
    return rollup.rollup_daily(Tables(spark, root).report_data(), as_of, tz)


def rollup_high_water(spark: SparkSession, root: str, granularity: str = "HOUR") -> DataFrame:
    t = Tables(spark, root)
    return rollup.rollup_high_water(t.report_data(), t.country_keywords(), granularity)


def rollup_incremental(spark: SparkSession, root: str, granularity: str = "HOUR",
                       as_of: str = D.AS_OF, tz: str = "UTC") -> DataFrame:
    t = Tables(spark, root)
    return rollup.rollup_incremental(t.report_data(), t.country_keywords(), granularity, as_of, tz)


def rollup_merge(spark: SparkSession, root: str, as_of: str = D.AS_OF, tz: str = "UTC") -> DataFrame:
    r = Tables(spark, root).report_data()
    return rollup.rollup_merge(r, rollup.rollup_hourly(r, as_of, tz), "HOUR")


def country_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.country_totals(t.report_data(), t.country_keywords())


def rollup_audit(spark: SparkSession, root: str, as_of: str = D.AS_OF, tz: str = "UTC") -> DataFrame:
    return rollup.rollup_audit(Tables(spark, root).report_data(), as_of, tz)


# -- insight into authors and keywords ---------------------------------------
def mention_surges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mentions.mention_surges(t.statuses(), t.country_keywords())


def post_spread(spark: SparkSession, root: str) -> DataFrame:
    return spread.post_spread(Tables(spark, root).statuses())


def late_losses(spark: SparkSession, root: str) -> DataFrame:
    """Posts and votes that a mention stream would lose for each time it waits for late posts."""
    t = Tables(spark, root)
    return lateness.late_losses(feed.status_ingest(t.status_messages()), t.country_keywords())


def mention_voices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return authors.mention_voices(t.statuses(), t.country_keywords())


def keyword_yield(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return keywords.keyword_yield(t.statuses(), t.country_keywords())


def keyword_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return keywords.keyword_candidates(t.statuses(), t.country_keywords())


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    return authors.author_influence(Tables(spark, root).statuses())
