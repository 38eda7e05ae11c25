"""Every query with a DuckDB statement of its result is compared with it."""

import pytest

from exitpulse.operators import authors, dictionary, favorites, keywords, leaderboards, mentions, reports, rollup, spread, statuses, tagging, tweets
from exitpulse.plans import jobs, reads, runs

from .helpers import assert_same, duck

CASES = {
    "keyword_list": (reads.keyword_list, dictionary.KEYWORD_LIST_SQL),
    "supported_countries": (reads.supported_countries, dictionary.SUPPORTED_COUNTRIES_SQL),
    "tag_countries": (reads.tag_countries, tagging.TAG_COUNTRIES_SQL),
    "track_filter": (reads.track_filter, tagging.TRACK_FILTER_SQL),
    "status_source": (reads.status_source, statuses.STATUS_SOURCE_SQL),
    "originals_only": (reads.originals_only, statuses.ORIGINALS_ONLY_SQL),
    "resolve_retweets": (reads.resolve_retweets, statuses.RESOLVE_RETWEETS_SQL),
    "popularity": (reads.popularity, statuses.POPULARITY_SQL),
    "build_tweet": (reads.build_tweet, statuses.BUILD_TWEET_SQL),
    "tweet_documents": (reads.tweet_documents, statuses.TWEET_DOCUMENTS_SQL),
    "country_mentions": (reads.country_mentions, mentions.COUNTRY_MENTIONS_SQL),
    "eu_total": (reads.eu_total, mentions.EU_TOTAL_SQL),
    "hourly_mentions": (reads.hourly_mentions, mentions.HOURLY_MENTIONS_SQL),
    "batch_counts": (reads.batch_counts, mentions.BATCH_COUNTS_SQL),
    "traffic_stats": (reads.traffic_stats, mentions.TRAFFIC_STATS_SQL),
    "stream_traffic_stats": (runs.stream_traffic_stats, mentions.TRAFFIC_STATS_SQL),
    "window_popularity": (reads.window_popularity, leaderboards.WINDOW_POPULARITY_SQL),
    "window_user_counts": (reads.window_user_counts, leaderboards.WINDOW_USER_COUNTS_SQL),
    "window_active_users": (reads.window_active_users, leaderboards.WINDOW_ACTIVE_USERS_SQL),
    "top_tweets": (reads.top_tweets, leaderboards.TOP_TWEETS_SQL),
    "top_users": (reads.top_users, leaderboards.TOP_USERS_SQL),
    "tweet_store_scan": (reads.tweet_store_scan, tweets.TWEET_STORE_SCAN_SQL),
    "tweets_after": (reads.tweets_after, tweets.TWEETS_AFTER_SQL),
    "tweets_before": (reads.tweets_before, tweets.TWEETS_BEFORE_SQL),
    "tweets_lambda_above": (reads.tweets_lambda_above, tweets.TWEETS_LAMBDA_ABOVE_SQL),
    "tweets_untagged": (reads.tweets_untagged, tweets.TWEETS_UNTAGGED_SQL),
    "tweets_by_countries": (reads.tweets_by_countries, tweets.TWEETS_BY_COUNTRIES_SQL),
    "tweet_by_id": (reads.tweet_by_id, tweets.TWEET_BY_ID_SQL),
    "tweets_refreshable": (reads.tweets_refreshable, tweets.TWEETS_REFRESHABLE_SQL),
    "dedupe_tweets": (reads.dedupe_tweets, tweets.DEDUPE_TWEETS_SQL),
    "refresh_candidates": (reads.refresh_candidates, tweets.REFRESH_CANDIDATES_SQL),
    "latest_tweets": (reads.latest_tweets, tweets.LATEST_TWEETS_SQL),
    "tweet_store_page": (reads.tweet_store_page, tweets.TWEET_STORE_PAGE_SQL),
    "status_lookup": (reads.status_lookup, tweets.STATUS_LOOKUP_SQL),
    "favorite_lookup": (reads.favorite_lookup, favorites.FAVORITE_LOOKUP_SQL),
    "favorite_deltas": (reads.favorite_deltas, favorites.FAVORITE_DELTAS_SQL),
    "favorite_votes": (reads.favorite_votes, favorites.FAVORITE_VOTES_SQL),
    "country_zero_fill": (reads.country_zero_fill, favorites.COUNTRY_ZERO_FILL_SQL),
    "report_series": (reads.report_series, reports.REPORT_SERIES_SQL),
    "report_since": (reads.report_since, reports.REPORT_SINCE_SQL),
    "report_between": (reads.report_between, reports.REPORT_BETWEEN_SQL),
    "report_page": (reads.report_page, reports.REPORT_PAGE_SQL),
    "full_report": (reads.full_report, reports.FULL_REPORT_SQL),
    "report_pairs": (reads.report_pairs, reports.REPORT_PAIRS_SQL),
    "report_24h": (reads.report_24h, reports.REPORT_24H_SQL),
    "dashboard_series": (reads.dashboard_series, reports.DASHBOARD_SERIES_SQL),
    "stacked_series": (reads.stacked_series, reports.STACKED_SERIES_SQL),
    "report_census": (reads.report_census, reports.REPORT_CENSUS_SQL),
    "store_totals": (reads.store_totals, reports.STORE_TOTALS_SQL),
    "country_totals": (reads.country_totals, reports.COUNTRY_TOTALS_SQL),
    "rollup_hourly": (reads.rollup_hourly, rollup.ROLLUP_HOURLY_SQL),
    "rollup_daily": (reads.rollup_daily, rollup.ROLLUP_DAILY_SQL),
    "rollup_high_water": (reads.rollup_high_water, rollup.ROLLUP_HIGH_WATER_SQL),
    "rollup_incremental": (reads.rollup_incremental, rollup.ROLLUP_INCREMENTAL_SQL),
    "rollup_merge": (reads.rollup_merge, rollup.ROLLUP_MERGE_SQL),
    "hourly_rollup_job": (runs.hourly_rollup_job, rollup.HOURLY_ROLLUP_JOB_SQL),
    "daily_rollup_job": (runs.daily_rollup_job, rollup.DAILY_ROLLUP_JOB_SQL),
    "report_upsert": (runs.report_upsert, rollup.REPORT_UPSERT_SQL),
    "tweet_store_append": (runs.tweet_store_append, jobs.TWEET_STORE_APPEND_SQL),
    "tweet_store_upsert": (runs.tweet_store_upsert, jobs.TWEET_STORE_UPSERT_SQL),
    "tweet_store_delete": (runs.tweet_store_delete, jobs.TWEET_STORE_DELETE_SQL),
    "lambda_increment": (runs.lambda_increment, jobs.LAMBDA_INCREMENT_SQL),
    "lambda_sweep": (runs.lambda_sweep, jobs.LAMBDA_SWEEP_SQL),
    "favorite_refresh": (runs.favorite_refresh, jobs.FAVORITE_REFRESH_SQL),
    "rollup_audit": (reads.rollup_audit, rollup.ROLLUP_AUDIT_SQL),
    "mention_surges": (reads.mention_surges, mentions.MENTION_SURGES_SQL),
    "post_spread": (reads.post_spread, spread.POST_SPREAD_SQL),
    "mention_voices": (reads.mention_voices, authors.MENTION_VOICES_SQL),
    "keyword_candidates": (reads.keyword_candidates, keywords.KEYWORD_CANDIDATES_SQL),
    "store_retag": (runs.store_retag, statuses.RETAGGED_STORE_SQL),
    "restarted_mentions": (runs.restarted_mentions, mentions.RESTARTED_MENTIONS_SQL),
    "report_append": (runs.report_append, jobs.REPORT_APPEND_SQL),
    "vote_post_ingest": (runs.vote_post_ingest, jobs.VOTE_POST_INGEST_SQL),
    "live_views": (runs.live_views, jobs.LIVE_VIEWS_SQL),
    "stream_mentions": (runs.stream_mentions, mentions.COUNTRY_MENTIONS_SQL),
    "stream_fanout": (runs.stream_fanout, jobs.MENTION_VOTES_SQL),
    "votes": (runs.votes, jobs.VOTES_SQL),
}

# The histories return about 2.4 million rows at every scale (one leaderboard
# per 10-second slide); they are checked on the smallest tables.
HEAVY = {
    "popularity_history": (reads.popularity_history, leaderboards.POPULARITY_HISTORY_SQL),
    "user_leaderboard_history": (reads.user_leaderboard_history, leaderboards.USER_LEADERBOARD_HISTORY_SQL),
}


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf01, con01, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf01), con01, sql)


@pytest.mark.parametrize("name", sorted(HEAVY))
def test_history_matches_sql(spark, sf001, name):
    fn, sql = HEAVY[name]
    assert_same(fn(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name", ["tag_countries", "country_mentions", "dedupe_tweets",
                                  "favorite_refresh", "tweet_store_upsert", "vote_post_ingest",
                                  "hourly_rollup_job", "status_lookup", "rollup_audit", "mention_surges",
                                  "mention_voices", "post_spread", "keyword_candidates", "store_retag", "restarted_mentions"])
def test_odd_rows(spark, name):
    from .conftest import data_root
    odd = data_root() + "/odd"
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), duck(odd), sql)
